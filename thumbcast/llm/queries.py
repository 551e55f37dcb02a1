"""Queries that run the corpus operators on their input tables with production settings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from thumbcast.frames import create_local_df
from thumbcast.llm.alignment import Alignment
from thumbcast.llm.batches import whole_text
from thumbcast.llm.embedding_dedup import group_similar_embeddings
from thumbcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from thumbcast.llm.mixing import (
    Source,
    compute_capped_targets,
    mix_sources,
    compute_source_sizes,
)
from thumbcast.llm.packing import SequenceLengths, pack_sequences
from thumbcast.llm.phrases import SIGNATURE_HASHES, phrase_fingerprints
from thumbcast.llm.pieces import PieceModel
from thumbcast.llm.pseudo_likelihood import TrainingConfig, fit_and_score
from thumbcast.llm.quality import QualityRules, assess_quality
from thumbcast.llm.secrets import BASE_KINDS, LITERAL, scan_secrets
from thumbcast.llm.simhash import group_by_simhash
from thumbcast.llm.tables import read_table
from thumbcast.llm.token_ledger import TokenLedger
from thumbcast.llm.token_records import read_token_records, write_token_records
from thumbcast.llm.tokenizer import TokenizerFile, token_count
from thumbcast.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from thumbcast.sources.tables import Inputs
from thumbcast.workspace import generate_temp_path, materialize

# Standard mix: the weights 5, 2, 1 are assigned cyclically to sources in code point order. The total target is 1.5
# times the corpus size, and each source is capped at two epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_SIZE_FACTOR = 1.5
MIX_MAX_EPOCHS = 2

HELD_OUT_FOLDS = 5


def export_token_records(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token records, read them back, and return each one's offset, length and checksum."""
    output = output or generate_temp_path(spark, "token-records")
    write_token_records(
        read_table(spark, inputs), output, TokenizerFile.read(tokenizer)
    )
    n_tokens = (length("ids") / 4).cast("long")
    records_df = read_token_records(spark, output, packed=True)
    return records_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(
    spark: SparkSession, inputs: Inputs, *, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings connected by high cosine similarity, and keep the first of each group."""
    return group_similar_embeddings(
        read_table(spark, inputs, "embeddings"), threshold=threshold
    )


def packed_sequences(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lengths: SequenceLengths = SequenceLengths(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack each document's tokens, plus one EOS token, into training sequences of the allowed lengths."""
    n_tokens = token_count("text", TokenizerFile.read(tokenizer)) + 1
    token_counts_df = read_table(spark, inputs).select(
        "doc_id", n_tokens.alias("n_tokens")
    )
    return pack_sequences(materialize(token_counts_df, "token-counts"), lengths)


def source_mix(spark: SparkSession, inputs: Inputs, *, seed: int = 42) -> DataFrame:
    """Sample the standard mix to exact word counts, and return each document's words ``taken`` and their ``shards``.

    Rows with the same id, source and size are aggregated into one, with their sampled word counts summed.
    """
    sizes_df = read_table(spark, inputs).select(
        "doc_id", col("source").cast("string"), word_count().alias("size")
    )
    sizes_df = materialize(sizes_df, "word-counts")
    source_sizes = compute_source_sizes(sizes_df)
    targets = get_standard_mix_targets(source_sizes)

    keyed_df = sizes_df.withColumn("key", struct("doc_id", "source", "size"))
    samples_df = mix_sources(
        keyed_df, targets, whole_documents=False, seed=seed, id_column="key"
    )
    zero_counts_df = keyed_df.select(col("key").alias("doc_id"), lit(0).alias("taken"))
    doc_totals = samples_df.unionByName(
        zero_counts_df, allowMissingColumns=True
    ).groupBy(col("doc_id").alias("key"))
    doc_totals = doc_totals.agg(
        F.sum("taken").alias("taken"), sort_array(collect_set("shard")).alias("shards")
    )
    source_stats = [
        (source, size, targets[source]) for source, size in source_sizes.items()
    ]
    source_stats = broadcast(
        create_local_df(
            spark, source_stats, "name string, source_size long, target double"
        )
    )
    joined_df = doc_totals.join(source_stats, col("key.source").eqNullSafe(col("name")))
    return joined_df.select(
        "key.doc_id",
        "key.size",
        "source_size",
        "target",
        "taken",
        "key.source",
        "shards",
    )


def toxicity_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% flagged as ``held_out`` are excluded from training."""
    docs = read_table(spark, inputs)
    held_out = coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, lit(False)
    )
    model = fit_toxicity(
        docs, read_table(spark, inputs, "labels").filter(~held_out), settings
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, model)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "vote", "evidence"
    )


def document_quality(
    spark: SparkSession, inputs: Inputs, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute word and compression metrics for each document, and flag whether it passes the quality rules."""
    assessed_df = assess_quality(read_table(spark, inputs), rules)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed_df.select(
        *leading_cols,
        *(name for name in assessed_df.columns if name not in leading_cols),
    )


def language_model_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    training: TrainingConfig = TrainingConfig(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Train a masked language model on the corpus, and return each document's pseudo-log-likelihood and perplexity."""
    _, scores_df = fit_and_score(
        read_table(spark, inputs), TokenizerFile.read(tokenizer), training
    )
    return scores_df


def token_totals(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    batch_id: int | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Synchronize the token ledger in ``output`` with the corpus, and return its totals by source and language."""
    ledger = TokenLedger(spark, output or generate_temp_path(spark, "token-ledger"))
    batch_id = ledger.next_batch_id() if batch_id is None else batch_id
    ledger.synchronize(
        batch_id, read_table(spark, inputs), TokenizerFile.read(tokenizer)
    )
    return ledger.rollup()


def simhash_duplicates(
    spark: SparkSession,
    inputs: Inputs,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups_df = group_by_simhash(
        read_table(spark, inputs),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(
    spark: SparkSession, inputs: Inputs, *, threshold: float = 0.5
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex matches.

    A regex span covers the full match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit([*BASE_KINDS, LITERAL]), span["kind"])
        text = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"].alias("start"), rank.alias("rank"), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        span_strings = sort_array(transform(spans, to_sortable_struct))["text"]
        return array_join(span_strings, ",")

    return scan_secrets(read_table(spark, inputs), threshold=threshold).select(
        "doc_id",
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compute_token_alignment(
    spark: SparkSession,
    inputs: Inputs,
    *,
    tokenizer: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document, and return its token counts, how common its links are, and a digest."""
    alignment = Alignment(
        read_table(spark, inputs),
        TokenizerFile.read(tokenizer),
        PieceModel.read(piece_model),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return alignment.documents(alignment.pair_counts(), digest.alias("groups_sha256"))


def build_hard_negatives(
    spark: SparkSession,
    inputs: Inputs,
    *,
    anchor_step: int = 100,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings for anchors whose id is a multiple of ``anchor_step``."""
    return mine_hard_negatives(
        read_table(spark, inputs, "embeddings"),
        col("vec_id") % anchor_step == 0,
        mining,
    )


def compute_document_fingerprints(
    spark: SparkSession, inputs: Inputs, *, hashes: int = SIGNATURE_HASHES
) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase fingerprint, which can be used to estimate pairwise similarity."""
    return phrase_fingerprints(read_table(spark, inputs), hashes=hashes)


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(whole_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def get_standard_mix_targets(sizes: dict[Source, int]) -> dict[Source, float]:
    """Return each source's target size in the standard mix, given the output of ``compute_source_sizes``."""
    weights = dict(zip(sizes, cycle(MIX_WEIGHTS)))
    return compute_capped_targets(
        sizes, weights, MIX_SIZE_FACTOR * sum(sizes.values()), MIX_MAX_EPOCHS
    )
