"""Storage for a tokenized corpus as length-delimited binary records, with an offset index for shuffled reads.

records/<shard>.rec   frames (see ``framing``) in ascending id order; shard names sort in that order too
index/                Parquet: doc_id, shard, offset and length in bytes, n_tokens, shard_start in tokens
shards/               Parquet: shard, n_records, n_tokens, first_token
corpus.json           the tokenizer version and end token id; written last as the completion marker
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from thumbcast import files
from thumbcast.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    group_slices,
    start_offsets,
    text_slices,
    whole_text,
)
from thumbcast.llm.framing import CorruptRecordError, decode_frames, encode_frame
from thumbcast.llm.tokenizer import TokenizerFile

_INDEX_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "shard", "offset", "length", "n_tokens", "shard_start")
    ]
)
_INDEX_SPARK_SCHEMA = ", ".join(f"{name} long" for name in _INDEX_ARROW_SCHEMA.names)
_SHARDS_PER_TASK = 1_000_000
_INDEX_BATCH_ROWS = 50_000


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    *,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the records to ``folder``, which must not exist yet.

    Texts are range-partitioned by integer id, and each task writes its own shards of about ``shard_bytes``. Shards
    are staged in temporary files and renamed once complete, so task retries are idempotent.

    A null or empty text produces a record containing only ``end_id``. Long texts are never split across records.
    Null ids sort first. Rows with duplicate ids each get a record, ordered by text hash. Empty input produces a
    corpus with no shards. Other columns are ignored.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id")
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, f"{folder}/records")

    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        whole_text(text_column).alias("text"),
    )
    sort_keys = ["doc_id", xxhash64("text")]
    write_partition = partial(
        _write_shards,
        folder=folder,
        tokenizer=tokenizer,
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    index_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        _INDEX_SPARK_SCHEMA,
    )
    index_df.write.parquet(f"{folder}/index")

    shard_stats = _read_stored_index(spark, folder).groupBy("shard")
    shard_stats = shard_stats.agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("first_token", first_token).write.parquet(f"{folder}/shards")
    files.write_json(
        spark,
        f"{folder}/corpus.json",
        {"tokenizer": tokenizer.version, "end_id": end_id},
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's doc_id, shard, offset, length, n_tokens and ``start``, its global token offset."""
    if not files.exists(spark, f"{folder}/corpus.json"):
        raise FileNotFoundError(f"{folder} holds no complete corpus")
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "first_token")
    index_df = _read_stored_index(spark, folder).join(shards_df, "shard")
    token_offset = col("first_token") + col("shard_start")
    return index_df.select(
        "doc_id", "shard", "offset", "length", "n_tokens", token_offset.alias("start")
    )


def read_token_records(
    spark: SparkSession,
    folder: str,
    *,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` and ``ids``, in stored order or shuffled by ``shuffle_seed``.

    Only the index is shuffled; tasks then fetch records by offset, coalescing adjacent reads. With ``packed``,
    ``ids`` is a binary of little-endian unsigned 32-bit integers instead of an array. A corrupt record fails the job.
    """
    sort_keys = (
        ["start"] if shuffle_seed is None else [xxhash64(lit(shuffle_seed), "start")]
    )
    index_df = (
        read_index(spark, folder)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    fetch_partition = partial(
        _fetch_records, folder=files.qualify_path(spark, folder), packed=packed
    )
    return map_batches(
        index_df,
        fetch_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _read_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SPARK_SCHEMA).parquet(f"{folder}/index")


def _resolve_records_folder(folder: str) -> tuple[FileSystem, str]:
    """Resolve the Hadoop URI ``folder`` to an Arrow filesystem and the path of its records directory."""
    if folder.startswith("file:"):
        return LocalFileSystem(), f"{folder.removeprefix('file:')}/records"
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{folder}/records"))


def _shard_name(shard_id: int) -> str:
    return f"{shard_id:014d}.rec"


def _encode_frames(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, shard_bytes: int
) -> Iterator[tuple[int, int | None, int, bytes]]:
    """Yield the shard id, document id, token count and encoded frame for each document."""
    first_shard_id = TaskContext.get().partitionId() * _SHARDS_PER_TASK
    bytes_written = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                tokenizer.encode(batch["text"][row_slice]),
            ):
                frame = encode_frame(doc_id, np.append(ids.values.to_numpy(), end_id))
                yield first_shard_id + min(
                    bytes_written // shard_bytes, _SHARDS_PER_TASK - 1
                ), doc_id, len(ids) + 1, frame
                bytes_written += len(frame)


def _write_shards(
    batches: Batches,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_bytes: int,
) -> Batches:
    fs, path = _resolve_records_folder(folder)
    index_rows = []
    for shard_id, frames in groupby(
        _encode_frames(batches, tokenizer, end_id, shard_bytes), key=itemgetter(0)
    ):
        staging_path = f"{path}/.{uuid.uuid4().hex}"
        byte_offset = 0
        token_offset = 0
        with fs.open_output_stream(staging_path, buffer_size=1 << 20) as sink:
            for _, doc_id, n_tokens, frame in frames:
                sink.write(frame)
                index_rows.append(
                    (doc_id, shard_id, byte_offset, len(frame), n_tokens, token_offset)
                )
                byte_offset, token_offset = (
                    byte_offset + len(frame),
                    token_offset + n_tokens,
                )
                if len(index_rows) == _INDEX_BATCH_ROWS:
                    yield pa.record_batch(
                        list(zip(*index_rows)), schema=_INDEX_ARROW_SCHEMA
                    )
                    index_rows = []
        fs.move(staging_path, f"{path}/{_shard_name(shard_id)}")
    if index_rows:
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_ARROW_SCHEMA)


def _fetch_records(batches: Batches, folder: str, packed: bool) -> Batches:
    fs, path = _resolve_records_folder(folder)
    for batch in batches:
        for row_slice in group_slices(
            start_offsets(batch["length"].to_numpy()) // SLICE_BYTES
        ):
            index_rows = batch[row_slice]
            doc_ids, ids = zip(*_read_entries(fs, path, index_rows))
            if list(doc_ids) != index_rows["doc_id"].to_pylist():
                raise CorruptRecordError(
                    "the records are not those that the index names"
                )
            if packed:
                ids = pa.array(
                    [values.astype("<u4").tobytes() for values in ids], pa.binary()
                )
            else:
                ids = pa.array(
                    [values.astype(np.int32) for values in ids], pa.list_(pa.int32())
                )
            yield pa.record_batch(
                [pa.array(doc_ids, pa.int64()), index_rows["start"], ids],
                ["doc_id", "start", "ids"],
            )


def _read_entries(
    fs: FileSystem, path: str, index_rows: pa.RecordBatch
) -> list[tuple[int | None, np.ndarray]]:
    """Return the records for ``index_rows`` in input order. Each shard is opened once and read in offset order."""
    read_order = np.lexsort((index_rows["offset"], index_rows["shard"]))
    shard_ids, offsets, lengths = (
        index_rows[name].to_numpy()[read_order]
        for name in ("shard", "offset", "length")
    )
    records = []
    for shard_slice in group_slices(shard_ids):
        with fs.open_input_file(
            f"{path}/{_shard_name(shard_ids[shard_slice.start])}"
        ) as source:
            records += _read_frames(source, offsets[shard_slice], lengths[shard_slice])
    if len(records) != len(index_rows):
        raise CorruptRecordError("the records are not those that the index names")
    return [records[i] for i in np.argsort(read_order)]


def _read_frames(
    source: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    for contiguous_slice in group_slices(offsets - start_offsets(lengths)):
        n_bytes = lengths[contiguous_slice].sum()
        data = source.read_at(n_bytes, offsets[contiguous_slice.start])
        if len(data) < n_bytes:
            raise CorruptRecordError("a shard is cut short")
        yield from decode_frames(data)
