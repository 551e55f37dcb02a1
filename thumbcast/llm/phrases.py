"""Lempel-Ziv phrase fingerprints (Raff and Nicholas 2017).

Text is parsed as in LZ78: each phrase is the shortest substring that is not yet in the dictionary. Texts that compress
well together build similar dictionaries, so the Jaccard similarity of their phrase sets is a proxy for compression
distance. A fingerprint keeps the smallest hashes of the set (a bottom-k MinHash sketch) to estimate that similarity.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from thumbcast.columns import quoted
from thumbcast.functions.core import ColumnOrName, as_column, evaluate_once
from thumbcast.llm.batches import map_text_rows

SIGNATURE_HASHES = 128


def phrase_fingerprints(
    docs: DataFrame,
    *,
    hashes: int = SIGNATURE_HASHES,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, computed by :func:`with_fingerprints`."""
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    return with_fingerprints(texts, {"fingerprint": "text"}, hashes).drop("text")


def with_fingerprints(
    df: DataFrame,
    text_columns: Mapping[str, ColumnOrName],
    hashes: int = SIGNATURE_HASHES,
) -> DataFrame:
    """Add a fingerprint column for each entry of ``text_columns``, which maps output names to input columns.

    A fingerprint is the ascending array of the smallest ``hashes`` 32-bit phrase hashes of the full text. No shuffle
    is needed. Identical texts get identical fingerprints and are parsed once per batch, even across columns. Null or
    empty text has an empty fingerprint. Parsing is linear in text length, and the dictionary for a very long text
    takes about 20 times its size in memory. Duplicate rows are preserved, empty input returns an empty result, and
    existing columns with an output name are replaced.
    """
    if hashes < 1:
        raise ValueError("a fingerprint needs at least one hash")

    def compute_signatures(*columns: pa.Array) -> list[list[np.ndarray]]:
        column_values = [column.to_pylist() for column in columns]
        signatures = {
            text: _compute_signature(text, hashes)
            for text in set().union(*column_values)
        }
        return [[signatures[text] for text in row] for row in zip(*column_values)]

    passthrough_columns = [name for name in df.columns if name not in text_columns]
    signatures_column = map_text_rows(
        list(text_columns.values()), compute_signatures, "array<array<int>>"
    )
    with_signatures = df.select(
        struct(*map(quoted, passthrough_columns)).alias("row"),
        signatures_column.alias("signed"),
    )
    fingerprint_columns = (
        col("signed")[index].alias(name) for index, name in enumerate(text_columns)
    )
    return with_signatures.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        *fingerprint_columns
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, hashes: int = SIGNATURE_HASHES
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's smallest ``hashes`` values found in both fingerprints.

    The result is exact if the phrase sets have at most ``hashes`` phrases combined. Otherwise it is an unbiased
    estimate with a standard error under ``0.5 / sqrt(hashes)``. Two empty fingerprints have a similarity of 1.
    """

    def compute_overlap(min_hashes: Column) -> Column:
        intersection = array_intersect(min_hashes, array_intersect(left, right))
        return when(size(min_hashes) == 0, 1.0).otherwise(
            try_divide(size(intersection), size(min_hashes))
        )

    return evaluate_once(
        F.slice(sort_array(array_union(left, right)), 1, hashes), compute_overlap
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format the fingerprint as a hex string with eight digits per hash."""
    hex_hashes = transform(
        as_column(fingerprint), lambda x: lpad(F.hex(x.cast("long") + 2**31), 8, "0")
    )
    return lower(array_join(hex_hashes, ""))


def parse_phrases(text: str) -> set[str]:
    """Return the text's LZ78 phrase dictionary. Any trailing partial phrase is already in the dictionary."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(text: str, hashes: int) -> np.ndarray:
    phrases = parse_phrases(text)
    values = np.sort(
        np.fromiter(map(xxh3_64_intdigest, phrases), np.uint64, len(phrases)).astype(
            np.int32
        )
    )
    return np.concatenate(
        [values[:1], values[1:][values[1:] != values[:-1]][: hashes - 1]]
    )
