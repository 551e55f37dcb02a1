"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

    commits/<version>.json   one manifest per applied batch, listing the tables below; writing it commits the batch
    batches/<name>/entries   signed document and token counts per document: the batch's retractions and additions
    batches/<name>/totals    the previous totals plus those entries
    batches/<name>/folded    a periodic compaction of all entries so far, which later batches read instead

Entries are sorted by id, so a batch can use Parquet statistics to skip data outside the id ranges it affects.
"""

import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    grouping_id,
    lit,
    struct,
    xxhash64,
)

from thumbcast import files
from thumbcast.frames import create_local_df
from thumbcast.llm.tokenizer import TokenizerFile, token_count
from thumbcast.workspace import materialize

GROUP = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, text_hash long, {_TOTALS_SCHEMA}"
_ENTRY_KEY = ("doc_id", "text_hash", *GROUP)
_ID_RANGES = 64


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    batch_id: int = -1
    entries: list[str] = field(default_factory=list)
    totals: list[str] = field(default_factory=list)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version, ``text_hash`` and ``n_tokens`` per document."""
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer"),
        xxhash64("text").alias("text_hash"),
        token_count("text", tokenizer).alias("n_tokens"),
    )


class TokenLedger:
    """An append-only, single-writer ledger of token counts stored in ``folder``, which need not exist yet.

    A batch never reads texts outside its input or re-aggregates the corpus. It looks up the stored counts in the
    affected id ranges and applies the deltas to the totals.
    """

    def __init__(self, spark: SparkSession, folder: str, *, fold_every: int = 32):
        self._spark = spark
        self._folder = folder
        self._fold_every = fold_every

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return True if it was committed, or False if it was a replay.

        Each ``doc_id`` in ``deleted`` is first removed for all tokenizers. ``counts``, in the format returned by
        ``count_tokens``, is then upserted by document id and tokenizer. Batch ids are non-negative and increasing,
        as in ``foreachBatch``. An id at or below the latest committed one is a replay and is skipped, and a batch
        that failed midway is safe to retry.

        Null is a valid id, source, language or tokenizer. Null counts and null or empty texts count as 0 tokens.
        Rows with duplicate ids within a batch are all counted, and are replaced or deleted together. Deleting an
        unknown id is a no-op. An empty batch only consumes its batch id. Other columns are ignored.
        """
        if batch_id < 0:
            raise ValueError("batch ids start at 0")
        head = self._head()
        if batch_id <= head.batch_id:
            return False

        batch_path = f"batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        empty_df = create_local_df(self._spark, [], _ENTRIES_SCHEMA)
        added_df = (
            empty_df
            if counts is None
            else materialize(_to_ledger_entries(counts), "added-counts")
        )
        deleted_df = (
            empty_df
            if deleted is None
            else materialize(deleted.select(col("doc_id").cast("long")), "deleted-ids")
        )
        stored_df = self._read(head.entries, _ENTRIES_SCHEMA).filter(
            _build_id_range_filter(
                added_df.select("doc_id").union(deleted_df.select("doc_id"))
            )
        )
        delta_path = self._write(
            _range_partition_by_id(_signed_entries(stored_df, added_df, deleted_df)),
            f"{batch_path}/entries",
        )
        combined_df = self._read(head.totals, _TOTALS_SCHEMA).unionByName(
            self._read([delta_path], _TOTALS_SCHEMA)
        )
        totals_path = self._write(
            _aggregate_net_counts(combined_df, GROUP), f"{batch_path}/totals"
        )
        entry_paths = [*head.entries, delta_path]
        if len(entry_paths) > self._fold_every:
            entry_paths = [
                self._write(
                    _range_partition_by_id(
                        _aggregate_net_counts(
                            self._read(entry_paths, _ENTRIES_SCHEMA), _ENTRY_KEY
                        )
                    ),
                    f"{batch_path}/folded",
                )
            ]

        staging_path = f"{self._folder}/{batch_path}/commit.json"
        files.write_json(
            self._spark,
            staging_path,
            asdict(_Commit(head.version + 1, batch_id, entry_paths, [totals_path])),
        )
        files.make_folder(self._spark, f"{self._folder}/commits")
        files.rename(self._spark, staging_path, self._commit_path(head.version + 1))
        return True

    def synchronize(
        self, batch_id: int, docs: DataFrame, tokenizer: TokenizerFile
    ) -> bool:
        """Commit the inserts, updates and deletes needed to match the full corpus snapshot ``docs``.

        Every text is hashed, but only changed documents are tokenized. Counts stored without a ``text_hash`` are
        treated as changed. If most documents changed, all are tokenized in place to avoid joining the texts.
        """
        if 0 <= batch_id < self.next_batch_id():
            return False
        stored_df = self.documents()
        deleted_df = _null_safe_join(stored_df, docs, ["doc_id"], "left_anti")
        incoming_df = _to_ledger_entries(
            count_tokens(docs, tokenizer).withColumn("n_tokens", lit(0))
        )
        retractions_df = _negate_counts(
            stored_df.filter(col("tokenizer") == tokenizer.version).withColumn(
                "n_tokens", lit(0)
            )
        )
        changed_ids_df = (
            _aggregate_net_counts(incoming_df.unionByName(retractions_df), _ENTRY_KEY)
            .select("doc_id")
            .distinct()
        )
        changed_ids_df = materialize(changed_ids_df, "changed-documents")
        upserts_df = (
            docs
            if 2 * changed_ids_df.count() > docs.count()
            else _null_safe_join(docs, changed_ids_df, ["doc_id"])
        )
        return self.commit(batch_id, count_tokens(upserts_df, tokenizer), deleted_df)

    def next_batch_id(self) -> int:
        """Return the smallest batch id that would not be treated as a replay."""
        return self._head().batch_id + 1

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty source, language and tokenizer group."""
        return self._read(self._head().totals, _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return per-tokenizer totals at each ``level``: ``source_lang``, ``source``, ``lang`` and ``all``."""
        grouping_sets = [
            ["tokenizer", *keys]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        level = lit(["source_lang", "source", "lang", "all"])[grouping_id().cast("int")]
        grouped = self.totals().groupingSets(
            grouping_sets, "tokenizer", "source", "lang"
        )
        return grouped.agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens")),
        )

    def documents(self) -> DataFrame:
        """Return the current net counts for each document."""
        return _aggregate_net_counts(
            self._read(self._head().entries, _ENTRIES_SCHEMA), _ENTRY_KEY
        )

    def _head(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so a binary search avoids listing the directory."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _Commit(**files.read_json(self._spark, self._commit_path(latest_version)))
            if latest_version
            else _Commit()
        )

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/commits/{version:010d}.json"

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        paths = [f"{self._folder}/{table}" for table in tables]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], schema)
        )

    def _write(self, df: DataFrame, table: str) -> str:
        df.write.parquet(f"{self._folder}/{table}")
        return table


def _range_partition_by_id(entries: DataFrame) -> DataFrame:
    return entries.repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def _build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate that covers all the given ids with a small number of narrow ranges."""
    doc_id = col("doc_id")
    min_id, max_id = ids.agg(F.min(doc_id), F.max(doc_id)).first()
    if min_id is None:
        return doc_id.isNull()
    buckets = ids.dropna().groupBy(
        expr(f"doc_id div {(max_id - min_id) // _ID_RANGES + 1}")
    )
    ranges = buckets.agg(F.min(doc_id), F.max(doc_id)).collect()
    return reduce(
        or_,
        (doc_id.between(lower, upper) for _, lower, upper in ranges),
        doc_id.isNull(),
    )


def _signed_entries(
    stored: DataFrame, added: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Compute deltas as new counts minus stored counts for the affected documents. Unchanged entries cancel out."""
    remaining_df = _null_safe_join(stored, deleted, ["doc_id"], "left_anti")
    stale_df = _null_safe_join(stored, deleted, ["doc_id"]).unionByName(
        _null_safe_join(remaining_df, added, ["doc_id", "tokenizer"])
    )
    return _aggregate_net_counts(
        added.unionByName(_negate_counts(stale_df)), _ENTRY_KEY
    )


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        col("doc_id").cast("long"),
        (col("text_hash") if "text_hash" in counts.columns else lit(None))
        .try_cast("long")
        .alias("text_hash"),
        *(col(name).cast("string") for name in GROUP),
        lit(1).cast("long").alias("n_documents"),
        coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
    )


def _negate_counts(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {name: -col(name) for name in ("n_documents", "n_tokens")}
    )


def _null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: list[str], how: str = "left_semi"
) -> DataFrame:
    return rows.join(
        right_df.select(struct(*keys).alias("_key")), struct(*keys) == col("_key"), how
    )


def _aggregate_net_counts(entries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    net_counts_df = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    return net_counts_df.filter("n_documents != 0 OR n_tokens != 0")
