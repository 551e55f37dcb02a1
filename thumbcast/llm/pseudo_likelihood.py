"""Masked pseudo-likelihood scoring (Salazar et al. 2020): how well each token is predicted by its context.

The vocabulary is built from word counts over the full corpus. Frequent words become tokens and the rest are split into
subword pieces, so the network predicts every part of every word and there are no out-of-vocabulary tokens.

The network is trained on every token. Training is data-parallel: the corpus is split into steps, each replica trains on
its partition of a step from the same starting weights, and Spark averages the results.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import islice, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, try_divide, xxhash64

from thumbcast import files
from thumbcast.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    slices_by_weight,
    start_offsets,
    text_slices,
    whole_text,
)
from thumbcast.llm.open_vocabulary import OpenVocabulary
from thumbcast.llm.tokenizer import TokenizerFile
from thumbcast.llm.window_network import (
    NetworkShape,
    WindowNetwork,
    build_token_stream,
    unigram_probabilities,
)
from thumbcast.llm.words import split_words
from thumbcast.workspace import generate_temp_path, materialize

_MIN_REPLICAS = 2
_SCORING_BYTES = 2 << 20
_SLICES_PER_COUNT = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Weights are averaged ``steps`` times per epoch. Each replica processes about ``replica_tokens`` tokens per step.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    steps: int = 4
    replica_tokens: int = 2_000_000
    batch: int = 512
    rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A masked language model: vocabulary, corpus frequency of each token id, and network shape and weights."""

    vocabulary: OpenVocabulary
    counts: np.ndarray
    shape: NetworkShape
    weights: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The tokenizer's version is stored, but not the tokenizer itself."""
        vocabulary = self.vocabulary
        id_arrays = {"word_ids": vocabulary.word_ids, "piece_ids": vocabulary.piece_ids}
        np.savez(
            buffer := io.BytesIO(),
            counts=self.counts,
            weights=self.weights,
            **id_arrays,
        )
        files.write_bytes(spark, f"{folder}/arrays.npz", buffer.getvalue())
        metadata = {
            "shape": asdict(self.shape),
            "tokenizer": vocabulary.tokenizer.version,
        }
        files.write_json(
            spark,
            f"{folder}/model.json",
            metadata | {"words": vocabulary.words.to_pylist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, tokenizer: TokenizerFile) -> Self:
        """The model that ``save`` wrote, which needs the tokenizer that it was trained with."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        if metadata["tokenizer"] != tokenizer.version:
            raise ValueError(
                f"the model was trained with {metadata['tokenizer']}, not {tokenizer.version}"
            )
        arrays = np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/arrays.npz")))
        shape = NetworkShape(
            **metadata["shape"] | {"radices": tuple(metadata["shape"]["radices"])}
        )
        words = pa.array(metadata["words"], pa.string())
        vocabulary = OpenVocabulary(
            words, arrays["word_ids"], arrays["piece_ids"], tokenizer
        )
        return cls(vocabulary, arrays["counts"], shape, arrays["weights"])


def fit_and_score(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on all of ``docs`` and return it with their ``score_documents`` output, encoding the texts once.

    Documents are assigned to steps and replicas by a hash of their id and tokens, so the model does not depend on
    input partitioning or row order. A corpus with no words produces an untrained model.
    """
    spark, shape = docs.sparkSession, training.shape
    vocabulary = OpenVocabulary.of(
        word_counts(docs, text_column=text_column), tokenizer, shape
    )
    encoded_df = _encode(docs, vocabulary, id_column, text_column)
    encoded_df = encoded_df.withColumn(
        "draw", xxhash64(lit(training.seed), "doc_id", "ids")
    )
    encoded_df = encoded_df.withColumn("step", pmod("draw", lit(training.steps)))
    encoded_df.write.partitionBy("step").parquet(
        temp_path := generate_temp_path(spark, "encoded-words")
    )
    encoded_df = spark.read.schema(encoded_df.schema).parquet(temp_path)
    model = LanguageModel(
        vocabulary,
        _count_ids(encoded_df, shape.n_ids),
        shape,
        shape.initial_weights(training.seed),
    )

    n_replicas = max(
        _MIN_REPLICAS,
        math.ceil(model.counts.sum() / training.steps / training.replica_tokens),
    )
    replica_id = pmod(xxhash64("draw"), lit(n_replicas)).cast("int").alias("replica")
    schedule = list(product(range(training.epochs), range(training.steps)))
    for global_step, (_, step) in enumerate(schedule):
        step_df = (
            encoded_df.filter(col("step") == step)
            .select(replica_id, "draw", "ids")
            .repartitionById(n_replicas, "replica")
        )
        step_config = replace(
            training,
            rate=training.rate * (1 - global_step / len(schedule)),
            seed=training.seed + global_step,
        )
        model = replace(
            model,
            weights=_train_step(step_df, model.counts, model.weights, step_config),
        )
    return model, _score(encoded_df, model)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each row.

    ``log_likelihood`` is the sum of the natural log-probabilities of all tokens in the text, given their left and right
    context. ``unigram_log_likelihood`` is the same sum without context, ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``, and ``context_gain`` is the per-token improvement over the unigram baseline.
    The gain is high for fluent text and low for randomly ordered words, regardless of word frequency.

    Null and empty texts have no tokens, log-likelihoods of 0, and null perplexity and gain. Long texts are not
    truncated and need temporary arrays of about 20 times their size. Duplicate rows and null ids are scored like any
    other row, empty input returns an empty result, and other columns are ignored.
    """
    return _score(
        materialize(
            _encode(docs, model.vocabulary, id_column, text_column), "encoded-words"
        ),
        model,
    )


def word_counts(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Return each distinct ``word`` in the corpus with its frequency ``n``."""
    counts_df = map_batches(
        docs.select(whole_text(text_column).alias("text")),
        _count_words,
        "word string, count long",
    )
    # Batches are already aggregated, so repartition first to skip a redundant map-side aggregation.
    return counts_df.repartition("word").groupBy("word").agg(F.sum("count").alias("n"))


def _count_words(batches: Batches) -> Batches:
    """Count words over many slices at a time, since frequent words are emitted again in every output batch."""
    slices = (
        split_words(batch["text"][row_slice])[0]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    while words := list(islice(slices, _SLICES_PER_COUNT)):
        yield pa.record_batch(
            pa.chunked_array(words).value_counts().flatten(), ["word", "count"]
        )


def _encode(
    docs: DataFrame, vocabulary: OpenVocabulary, id_column: str, text_column: str
) -> DataFrame:
    encoded = map_texts(
        text_column, vocabulary.encode, "struct<n_words: long, ids: binary>"
    )
    return docs.select(col(id_column).alias("doc_id"), encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def _decode(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.binary_length(encoded).to_numpy() // 2, np.frombuffer(
        b"".join(encoded.to_pylist()), "<u2"
    )


def _decoded_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["ids"]).to_numpy(), _SCORING_BYTES
        ):
            yield batch[row_slice], *_decode(batch["ids"][row_slice])


def _count_ids(encoded_df: DataFrame, n_ids: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = (
            np.bincount(ids, minlength=n_ids) for *_, ids in _decoded_slices(batches)
        )
        yield _to_sparse_batch(sum(counts, np.zeros(n_ids, np.int64)))

    return _vector_sum(
        map_batches(encoded_df.select("ids"), count_partition, "place int, value long"),
        n_ids,
    ).astype(np.int64)


def _train_step(
    step_df: DataFrame, counts: np.ndarray, weights: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one training step and return the average of the replicas' weights, weighted by token count.

    Each replica emits its token count, followed by its weight deltas scaled by that count.
    """

    def train_replica(table: pa.Table) -> pa.Table:
        stream, positions = build_token_stream(
            *_decode(table.sort_by("draw")["ids"]), config.shape.radius
        )
        np.random.default_rng([config.seed, table["replica"][0].as_py()]).shuffle(
            positions
        )
        network = WindowNetwork(config.shape, counts, weights)
        network.train(stream, positions, config.batch, config.rate)
        return pa.table(
            _to_sparse_batch(
                len(positions) * np.insert(network.weights - weights, 0, 1)
            )
        )

    sums = _vector_sum(
        step_df.groupBy("replica").applyInArrow(
            train_replica, "place int, value float"
        ),
        len(weights) + 1,
    )
    return (weights + sums[1:] / max(sums[0], 1)).astype(np.float32)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector).astype(np.int32)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _vector_sum(entries_df: DataFrame, length: int) -> np.ndarray:
    sums = entries_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), length)


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    metrics_ddl = "n_words long, n_tokens long, log_likelihood double, unigram_log_likelihood double"
    schema = f"{encoded_df.select('doc_id').schema.toDDL()}, {metrics_ddl}"
    score_fn = partial(
        _score_batches, shape=model.shape, counts=model.counts, weights=model.weights
    )
    return map_batches(
        encoded_df.select("doc_id", "n_words", "ids"), score_fn, schema
    ).withColumns(
        {
            "perplexity": exp(-try_divide("log_likelihood", "n_tokens")),
            "context_gain": try_divide(
                col("log_likelihood") - col("unigram_log_likelihood"), "n_tokens"
            ),
        }
    )


def _score_batches(
    batches: Batches, shape: NetworkShape, counts: np.ndarray, weights: np.ndarray
) -> Batches:
    network = WindowNetwork(shape, counts, weights)
    unigram_log_probs = np.log(unigram_probabilities(counts))
    for batch, lengths, ids in _decoded_slices(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": batch["n_words"],
                "n_tokens": lengths.astype(np.int64),
                "log_likelihood": _sum_segments(
                    network.log_probabilities(
                        *build_token_stream(lengths, ids, shape.radius)
                    ),
                    lengths,
                ),
                "unigram_log_likelihood": _sum_segments(
                    unigram_log_probs.take(ids), lengths
                ),
            }
        )


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths))
    sums[lengths > 0] = np.add.reduceat(
        values, start_offsets(lengths)[lengths > 0], dtype=np.float64
    )
    return sums
