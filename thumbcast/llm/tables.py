"""Reader for the Parquet corpus tables.

``documents`` has the columns doc_id, text, lang, source and n_chars; ``embeddings`` has vec_id, embedding and label;
``labels`` has doc_id and toxic. ``inputs`` is their parent folder, or a mapping from table name to path or DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from thumbcast.sources.tables import Inputs, locate

CORPUS_TABLES = ("documents", "embeddings", "labels")


def read_table(
    spark: SparkSession, inputs: Inputs, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table by name."""
    source = locate(spark, inputs, table_name)
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)
