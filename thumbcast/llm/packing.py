"""Pack documents into variable-length training sequences using best-fit-decreasing bin packing.

Pieces are placed longest first into the open sequence with the least remaining capacity that fits them. If none
fits, a new sequence is opened at the permitted length with the lowest cost per token. Finally, each sequence is shrunk
to the shortest permitted length that fits its contents (based on Friesen and Langston 1986, and Kang and Park 2003).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from thumbcast.operators.ordering import GROUP_ROWS, ORDINAL, with_ordinal
from thumbcast.workspace import ship_package

_SEQUENCES_PER_GROUP = 1 << 32
_MIN_GROUPS = 4


@dataclass(frozen=True)
class SequenceLengths:
    """Permitted sequence lengths and their training cost model, in tokens.

    A sequence costs a fixed ``overhead``, plus its length, plus a quadratic attention term that equals the linear
    term at ``attention_scale`` tokens.
    """

    permitted: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128
    attention_scale: float = 32768

    def __post_init__(self):
        if (
            not self.permitted
            or self.permitted[0] < 1
            or list(self.permitted) != sorted(set(self.permitted))
        ):
            raise ValueError("permitted lengths must be positive and ascending")

    def cost(self, length: int) -> float:
        """Return the training cost of one sequence of this length."""
        return self.overhead + length + length**2 / self.attention_scale


def pack_sequences(
    docs: DataFrame,
    lengths: SequenceLengths = SequenceLengths(),
    *,
    group_rows: int = 4096,
    seed: int = 42,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with its placement.

    ``doc_id``, ``item`` (the input row's ordinal), ``piece``, ``start`` and ``n_tokens`` identify the token span;
    ``sequence_id``, ``sequence_length`` and ``offset`` give its placement. Only documents over the maximum permitted
    length are split, into full-length pieces and a remainder; every token is placed exactly once. Rows are randomly
    assigned to groups of at most ``group_rows``, which are packed in parallel. The result depends on the rows and
    ``seed``, not their physical layout.

    Rows with a null or non-positive size are dropped. Duplicate rows and null ids are packed normally and
    distinguished by ``item``. Equal-sized pieces are ordered by ``item``, and ties between sequences go to the one
    opened first. Empty input returns an empty result, and other columns are ignored. ``docs`` is read twice, so
    persist it first if sizes are expensive to compute.
    """
    if group_rows < 1:
        raise ValueError("a group needs at least one row")
    ship_package(docs.sparkSession)
    max_length = lengths.permitted[-1]
    df = docs.select(
        col(id_column).alias("doc_id"), col(size_column).cast("long").alias("size")
    )
    items = with_ordinal(
        df.filter(col("size") > 0),
        [xxhash64(lit(seed), "doc_id", "size"), "doc_id", "size"],
    )
    n_groups = greatest(ceil(col(GROUP_ROWS) / group_rows), lit(_MIN_GROUPS))
    pieces = items.select(
        "doc_id",
        col(ORDINAL).alias("item"),
        (col(ORDINAL) % n_groups).alias("group"),
        "size",
        posexplode(sequence(lit(0), col("size") - 1, lit(max_length))).alias(
            "piece", "start"
        ),
    )
    n_tokens = least(col("size") - col("start"), lit(max_length)).cast("int")
    pieces = pieces.withColumn("n_tokens", n_tokens).drop("size")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("n_tokens", "descending"), ("item", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets, sequence_lengths = pack_best_fit(
            group["n_tokens"].to_pylist(), lengths
        )
        placement_columns = {
            "sequence_id": np.array(sequence_ids, np.int64)
            + group["group"][0].as_py() * _SEQUENCES_PER_GROUP,
            "sequence_length": np.array(sequence_lengths, np.int32)[sequence_ids],
            "offset": np.array(offsets, np.int32),
        }
        return pa.table(
            {name: group[name] for name in group.column_names if name != "group"}
            | placement_columns
        )

    schema = f"{pieces.drop('group').schema.toDDL()}, sequence_id long, sequence_length int, offset int"
    return pieces.groupBy("group").applyInArrow(pack_group, schema)


def pack_best_fit(
    sizes: Sequence[int], lengths: SequenceLengths
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order. Return each piece's sequence id and offset, and each sequence's final length."""
    permitted = lengths.permitted
    cheapest_lengths = [
        min(permitted[index:], key=lambda length: lengths.cost(length) / length)
        for index in range(len(permitted))
    ]
    open_sequences: list[tuple[int, int]] = []
    used_tokens, sequence_ids, offsets = [], [], []
    for size in sizes:
        index = bisect_left(open_sequences, (size, -math.inf))
        if index < len(open_sequences):
            capacity, sequence_id = open_sequences.pop(index)
        else:
            capacity = cheapest_lengths[bisect_left(permitted, size)]
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if capacity > size:
            insort(open_sequences, (capacity - size, sequence_id))
    return (
        sequence_ids,
        offsets,
        [permitted[bisect_left(permitted, used)] for used in used_tokens],
    )


def fill_sequences(pieces: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence from ``pack_sequences`` output: ``sequence_id``, padded ``ids`` and piece ``offsets``.

    ``tokens`` must have one row of ``ids`` per ``doc_id``, as returned by ``read_token_records``.
    """
    doc_tokens = tokens.select(col("doc_id").alias("owner"), "ids")
    piece_tokens = F.slice("ids", col("start").cast("int") + 1, col("n_tokens"))
    sequences = pieces.join(doc_tokens, col("doc_id").eqNullSafe(col("owner"))).groupBy(
        "sequence_id", "sequence_length"
    )
    sequences = sequences.agg(
        sort_array(collect_list(struct("offset", piece_tokens.alias("ids")))).alias(
            "parts"
        )
    )
    token_ids = flatten("parts.ids")
    padded = concat(
        token_ids, array_repeat(lit(pad_id), col("sequence_length") - F.size(token_ids))
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("parts.offset").alias("offsets")
    )
