"""Incremental, exactly-once processing of files that have arrived since the last run.

Each call processes all available files and returns, so it can be scheduled like a batch job. Spark's checkpoint
tracks the files in each micro-batch, and each output part is named after its batch ID. This makes writes idempotent:
a batch replayed after a crash is written only if its part has not already been committed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from thumbcast.sources.delimited import READ_OPTIONS
from thumbcast.sources.keyed import KeyedTable
from thumbcast.sources.ranges import read_parts
from thumbcast.sources.runs import Folder
from thumbcast.sources.schemas import get_table_schema
from thumbcast.sources.tables import Inputs, locate

# A stream cannot inspect headers up front, so a CSV header that does not match the declared schema is an error.
STREAM_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {**READ_OPTIONS, "header": True, "enforceSchema": False},
}

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's directory as a file stream using its declared schema."""
    if file_format not in STREAM_FORMATS:
        raise ValueError(
            f"cannot stream {file_format!r} files; choose from {', '.join(STREAM_FORMATS)}"
        )
    reader = spark.readStream.schema(get_table_schema(table)).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(
        locate(spark, inputs, table), file_format, **STREAM_FORMATS[file_format]
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so state never expires and late rows are accepted.

    Spark shuffles all rows for a key to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_col]), value_set=batch[key_col])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def incremental_enrich(
    stream_df: DataFrame,
    folder: Folder,
    schema: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each new micro-batch, append it to the folder's table and return the full table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.part(part_name := f"batch-{batch_id:09d}"):
            _consume_replayed_batch(batch_df)
        else:
            with folder.new_part(part_name) as part:
                part.write("table", transform(batch_df))

    _run_until_caught_up(stream_df, folder, "append", append_batch)
    folder.digest_markers()
    folder.report(table_rows=sum(part.figures["table_rows"] for part in folder.parts()))
    return read_parts(folder, "table", schema)


def incremental_upsert(
    aggregate_df: DataFrame, folder: Folder, key_col: str
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows for each new micro-batch and return the full table."""
    table = KeyedTable(folder, key_col, aggregate_df.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            _consume_replayed_batch(updates_df)
        else:
            table.upsert(updates_df, batch_id)

    _run_until_caught_up(aggregate_df, folder, "update", upsert_batch)
    return table.read()


def _run_until_caught_up(
    df: DataFrame, folder: Folder, mode: str, sink: Callable[[DataFrame, int], None]
) -> None:
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(sink).trigger(availableNow=True)
    )
    writer.start(checkpointLocation=folder.path("_progress")).awaitTermination()
    folder.report(batches=len(folder.part_names()))


def _consume_replayed_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since Spark commits its state only after all rows are consumed."""
    batch_df.write.format("noop").mode("append").save()
