"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from thumbcast.llm.mixing import mix_sources, compute_source_sizes
from thumbcast.llm.quality import filter_by_quality
from thumbcast.llm.queries import packed_sequences, get_standard_mix_targets, word_count
from thumbcast.llm.rows import fetch_rows, with_row_key
from thumbcast.llm.secrets import redact_secrets
from thumbcast.llm.simhash import group_by_simhash
from thumbcast.llm.tables import read_table
from thumbcast.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules. Null and empty texts are dropped; duplicate rows are all kept or all dropped."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, linked by SimHash (4-word shingles, Hamming distance at most 4).

    The row with the smallest id is kept, with null ids sorted last and ties broken by row hash.
    Duplicate rows fall into the same group, as do all null and empty texts.
    """
    keyed_df = with_row_key(docs)
    groups_df = group_by_simhash(
        keyed_df,
        shingle_words=4,
        max_distance=4,
        id_column="key",
        text_column="row.text",
    )
    return fetch_rows(
        keyed_df, groups_df.select(col("component_id").alias("key")).distinct()
    ).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping every row. Null text stays null and gets a null count."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to the standard mix targets and return them in shuffled shard order.

    A document appears at most twice and keeps its id. A null source is treated as a regular source, duplicate rows
    count as separate documents, and texts with no words are never sampled.
    """
    keyed_df = with_row_key(docs)
    sizes_df = materialize(
        keyed_df.select("key", "row.source", word_count("row.text").alias("size")),
        "word-counts",
    )
    sampled_df = mix_sources(
        sizes_df,
        get_standard_mix_targets(compute_source_sizes(sizes_df)),
        id_column="key",
    )
    mixed_df = fetch_rows(
        keyed_df, sampled_df.select(col("doc_id").alias("key"), "shard", "position")
    )
    return (
        mixed_df.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to positions in training sequences. Null or empty text yields only the end token."""
    return packed_sequences(spark, {"documents": docs})


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
