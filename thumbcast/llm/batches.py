"""Helpers for running NumPy and Arrow code on the record batches of a Spark task."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from thumbcast.functions.core import ColumnOrName, as_column
from thumbcast.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

# Text processing allocates temporary arrays several times the input size, so process this many bytes at a time.
SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def whole_text(text: ColumnOrName) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this package with ``mapInArrow``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array | list], data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes an array of non-null strings and returns one value per string."""
    _prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def to_arrow_array(values: pa.Array | list) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            to_arrow_array(func(texts[text_slice])) for text_slice in text_slices(texts)
        ]
        _release_freed_memory()
        return pa.concat_arrays([to_arrow_array([]), *results])

    return arrow_udf(apply_to_slices, data_type)(whole_text(text))


def map_text_rows(
    text_columns: Sequence[ColumnOrName], func: Callable[..., list], data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one non-null string array per column and returns one value per row."""
    _prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = pa.array(func(*columns), arrow_type)
        _release_freed_memory()
        return results

    return arrow_udf(apply_to_batch, data_type)(*map(whole_text, text_columns))


def text_slices(texts: pa.Array) -> list[slice]:
    """Return contiguous slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split all items into contiguous slices whose total weight exceeds ``limit`` by at most their last item."""
    return group_slices(start_offsets(weights) // limit)


def group_slices(*keys: np.ndarray) -> list[slice]:
    """Return one slice per run of consecutive items with equal values in every key."""
    count = len(keys[0])
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return (
        [slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), count])]
        if count
        else []
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset after concatenation (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def pack_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths, dtype=np.int64)], pa.int32()), values
    )


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and flattened values of a numeric list array without nulls."""
    return lists.value_lengths().to_numpy(), lists.flatten().to_numpy()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size for long texts, unless the session already configures it."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and allocators would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
