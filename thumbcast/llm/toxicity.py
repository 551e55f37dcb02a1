"""Toxicity scoring by exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

Toxicity usually comes from a few words, which barely affect a cosine over the full vocabulary. The vectors are
therefore restricted to selected terms: all words that a likelihood-ratio test associates with the toxic label (Yang and
Pedersen 1997). Neighbours are retrieved from block-max indexes and cast a distance-weighted vote, which Platt scaling
converts to a probability (Platt 1999).

Words of any length are identified by their 64-bit hashes. Terms and examples stay in distributed tables. Tasks receive
only a fixed-size Bloom filter, which drops most other words before the join with the terms table.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    coalesce,
    collect_list,
    count,
    count_if,
    exp,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from thumbcast.functions.core import ColumnOrName, evaluate_once
from thumbcast.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    pack_lists,
    text_slices,
    whole_text,
)
from thumbcast.llm.example_index import EVIDENCE_TYPE, ExampleIndex
from thumbcast.llm.words import hash_words, split_words
from thumbcast.operators.skew import look_up
from thumbcast.workspace import materialize

# Prior mean (slope, intercept) and prior precision of the calibration curve.
_PRIOR_CURVE = (8.0, -3.0)
_PRIOR_PRECISION = 0.02
_BLOOM_FILTER_WORDS = 1 << 16


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for sampling, term selection, indexing and calibration.

    The examples are a seeded sample of at most ``max_examples`` labelled rows. A word is selected as a term if its G
    statistic reaches ``min_evidence`` and it is at least ``min_lift`` times as common in toxic examples as in clean
    ones; set both to 0 to select every word. The index is split into shards of about ``shard_postings`` postings, at
    roughly 50 bytes per posting.
    """

    neighbours: int = 15
    max_examples: int = 100_000
    shard_postings: int = 500_000
    min_evidence: float = 15.0
    min_lift: float = 8.0
    calibration_share: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: each ``term`` and its ``idf``, their Bloom filter, the example index and calibration curve."""

    terms: DataFrame
    sieve: np.ndarray
    index: ExampleIndex
    neighbours: int
    curve: tuple[float, float] = _PRIOR_CURVE


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model by indexing labelled examples. Document frequencies come from all of ``docs``, labelled or not.

    Exact and near duplicates with the same label are deduplicated so that a large group cannot dominate the vote. The
    calibration curve is fitted on leave-one-out votes for examples held out from term selection.

    Labels other than 0 and 1, null ids and labels without a document are ignored; an id labelled both ways is toxic.
    Without usable labels the model finds no evidence and gives every text the same low score.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        whole_text(text_column).alias("text"),
    )
    label_df = labels.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(label_column).cast("int").alias("label"),
    )
    examples = materialize(
        _sample_examples(texts, label_df, settings), "toxicity-examples"
    )
    selected = materialize(_select_terms(examples, settings), "toxicity-terms")
    bloom = _build_bloom_filter(selected)

    doc_terms = texts.select(_sift("text", bloom).alias("held")).select(
        explode_outer("held.term").alias("term")
    )
    idf = 1 + log((1 + texts.count()) / (1 + count("*")))
    terms = materialize(
        doc_terms.groupBy("term").agg(idf.alias("idf")).join(selected, "term"),
        "term-weights",
    )

    examples = examples.select(
        F.col("doc_id").alias("row"),
        "label",
        "calibrates",
        _sift("text", bloom).alias("held"),
    )
    examples = materialize(examples, "sifted-examples")
    vectors = (
        _vectors(examples, terms)
        .join(examples.select("row", "label"), "row")
        .withColumnRenamed("row", "doc_id")
    )
    model = ToxicityModel(
        terms,
        bloom,
        ExampleIndex.build(vectors, settings.shard_postings),
        settings.neighbours,
    )
    return replace(model, curve=_calibrate(examples.filter("calibrates"), model))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, raw ``vote``, and nearest examples as ``evidence``.

    The score depends only on the row's full text, and no text is shuffled. Counting the words of a very long text takes
    about 20 times its size in memory. Ties between neighbours are broken by id. A text that is null, empty or has no
    selected terms gets no evidence and a vote of 0. Duplicate rows and null ids are scored like any other row, empty
    input gives an empty result, and other columns are ignored.
    """
    df = docs.select(
        F.col(id_column).alias("doc_id"), _sift(text_column, model.sieve).alias("held")
    )
    df = materialize(
        df.withColumn("row", monotonically_increasing_id()), "sifted-texts"
    )
    votes = _with_evidence(df, model, model.neighbours).withColumn(
        "vote", _weighted_vote()
    )
    slope, intercept = model.curve
    score = 1 / (1 + exp(-(slope * F.col("vote") + intercept)))
    return votes.select("doc_id", score.alias("score"), "vote", "evidence")


def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    labels = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    id_hash = xxhash64(lit(settings.seed), "doc_id")
    sample = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(id_hash)
        .limit(settings.max_examples)
    )

    def min_shingle_hash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
        return array_min(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        )

    minhash = evaluate_once(split("text", r"\s+"), min_shingle_hash)
    examples = texts.join(broadcast(sample), "doc_id").withColumn("sketch", minhash)
    for dedup_keys in (["sketch", "label"], ["doc_id"]):
        row_number = F.row_number().over(
            Window.partitionBy(*dedup_keys).orderBy("doc_id", xxhash64("text"))
        )
        examples = examples.withColumn("place", row_number).filter("place = 1")
    is_calibration = (
        pmod(xxhash64(id_hash), lit(1000)) < 1000 * settings.calibration_share
    )
    return examples.select(
        "doc_id", "label", "text", is_calibration.alias("calibrates")
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    train_df = examples.filter(~F.col("calibrates"))
    n_toxic, n_clean = train_df.agg(
        count_if(F.col("label") == 1), count_if(F.col("label") == 0)
    ).first()
    counts = map_batches(
        examples, _count_examples_per_word, "term long, toxic long, clean long"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )

    def log_likelihood(*cells: Column) -> Column:
        """Return the log-likelihood of the counts under their empirical proportions."""
        return sum(
            when(cell > 0, cell * log(cell / sum(cells))).otherwise(0.0)
            for cell in cells
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_loglik = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = greatest(
        2 * (split_loglik - log_likelihood(lit(n_toxic), lit(n_clean))), lit(0.0)
    )
    is_selected = (g_statistic >= settings.min_evidence) & (
        toxic * n_clean >= clean * n_toxic * settings.min_lift
    )
    return counts.filter(is_selected).select("term")


def _count_examples_per_word(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in (batch[rows] for rows in text_slices(batch["text"])):
            words, text_indices = split_words(chunk["text"])
            hashes, word_ids = hash_words(words)
            text_indices, pair_word_ids, _ = _count_pairs(
                text_indices, word_ids, len(hashes)
            )
            is_toxic = chunk["label"].to_numpy()[text_indices] == 1
            is_train = ~chunk["calibrates"].to_numpy(zero_copy_only=False)[text_indices]
            counts = (
                np.bincount(pair_word_ids[is_train & mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch([hashes, *counts], ["term", "toxic", "clean"])


def _count_pairs(
    text_indices: np.ndarray, word_ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, word id) pairs and their counts."""
    pairs, counts = np.unique(text_indices * n_words + word_ids, return_counts=True)
    return *np.divmod(pairs, max(n_words, 1)), counts


def _build_bloom_filter(terms: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the terms, stored as an array of 64-bit words."""
    index = expr(f"shiftright(term, 6) & {_BLOOM_FILTER_WORDS - 1}")
    bits = expr("bit_or(shiftleft(1L, int(term & 63)))")
    indices, values = (
        column.to_numpy() for column in terms.groupBy(index).agg(bits).toArrow().columns
    )
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom[indices] = values
    return bloom


def _sift(text: ColumnOrName, bloom: np.ndarray) -> Column:
    """Return the hash and count of each word in the text that passes the Bloom filter."""

    def count_candidate_terms(texts: pa.Array) -> pa.ListArray:
        words, text_indices = split_words(texts)
        hashes, word_ids = hash_words(words)
        in_filter = (
            bloom[hashes >> 6 & _BLOOM_FILTER_WORDS - 1] >> (hashes & 63) & 1
        ).astype(bool)[word_ids]
        text_indices, pair_word_ids, counts = _count_pairs(
            text_indices[in_filter], word_ids[in_filter], len(hashes)
        )
        entries = pa.StructArray.from_arrays(
            [hashes[pair_word_ids], counts], ["term", "count"]
        )
        return pack_lists(np.bincount(text_indices, minlength=len(texts)), entries)

    return map_texts(
        text, count_candidate_terms, "array<struct<term: long, count: long>>"
    )


def _vectors(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Build a sparse vector of ``terms`` and ``weights``, (1 + ln tf) * idf, for each ``row`` that has any terms."""
    entries = look_up(df.select("row", inline("held")), terms, "term").filter(
        F.col("idf").isNotNull()
    )
    entry = struct("term", ((1 + log("count")) * F.col("idf")).alias("weight"))
    vectors = entries.groupBy("row").agg(
        sort_array(collect_list(entry)).alias("vector")
    )
    return vectors.select(
        "row",
        F.col("vector.term").alias("terms"),
        F.col("vector.weight").alias("weights"),
    )


def _with_evidence(df: DataFrame, model: ToxicityModel, k: int) -> DataFrame:
    n_postings = df.agg(F.sum(size("held"))).first()[0] or 0
    evidence_df = df.drop("held").join(
        model.index.nearest(_vectors(df, model.terms), n_postings, k), "row", "left"
    )
    return evidence_df.withColumn(
        "evidence", coalesce("evidence", array().cast(EVIDENCE_TYPE))
    )


def _weighted_vote() -> Column:
    """Return the toxic fraction of the squared-cosine weights. A clean pseudo-count of 1 damps distant neighbours."""

    def sum_weights(examples: Column) -> Column:
        return aggregate(
            examples, lit(0.0), lambda acc, example: acc + example["cosine"] ** 2
        )

    return sum_weights(F.filter("evidence", lambda example: example["label"] == 1)) / (
        1 + sum_weights(F.col("evidence"))
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method on label counts grouped by rounded vote."""
    df = _with_evidence(examples, model, model.neighbours + 1)
    others = F.filter("evidence", lambda example: example["doc_id"] != F.col("row"))
    by_vote = df.withColumn("evidence", F.slice(others, 1, model.neighbours)).groupBy(
        F.round(_weighted_vote(), 3)
    )
    votes, n_rows, n_toxic = (
        col.to_numpy()
        for col in by_vote.agg(count("*"), F.sum("label")).toArrow().columns
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (n_rows * probs - n_toxic) + _PRIOR_PRECISION * (
            coefs - _PRIOR_CURVE
        )
        hessian = (
            inputs.T * (n_rows * probs * (1 - probs))
        ) @ inputs + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return max(float(coefs[0]), 0.0), float(coefs[1])
