"""Language detection using word and character n-gram profiles trained on labelled samples.

Each word gets one vote, split across languages by the relative frequency of its patterns. Words seen in training
are looked up directly; out-of-vocabulary words fall back to character n-grams of length one to three. Voting per
word rather than per character prevents a long URL or loanword from dominating a text of short words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    upper,
    when,
)

from thumbcast.frames import SMALL_ROW_BYTES, SMALL_TABLE_ROWS, collect_small
from thumbcast.functions.core import ColumnOrName
from thumbcast.functions.numbers import integer_divide
from thumbcast.functions.text import NULL_TOKENS, find_all, null_if_in
from thumbcast.operators.skew import skew_join
from thumbcast.workspace import checkpoint

MAX_LANGUAGES = 1_000
NGRAM_SIZES = (1, 2, 3)

# Scale votes to integers so that their sum, and hence the predicted label, is independent of summation order.
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in descending frequency, and a lookup table from each ``pattern`` to its ``votes`` in that order."""

    languages: list[str]
    patterns: DataFrame
    fits_broadcast: bool

    def with_votes(self, df: DataFrame, name: str) -> DataFrame:
        """Add the votes of each row's ``pattern`` as the column ``name``; null for an unseen pattern."""
        patterns = self.patterns.withColumnRenamed("votes", name)
        if self.fits_broadcast:
            return df.join(broadcast(patterns), "pattern", "left")
        return skew_join(df, patterns, "pattern", "left")


def fit_language_profiles(
    samples: DataFrame, label: str = "lang", text: str = "text"
) -> LanguageProfiles:
    """Fit language profiles on the samples that have both a label and text."""
    labelled = samples.filter(col(label).isNotNull()).select(
        col(label).alias("lang"), explode(_words(text))
    )
    word_counts = checkpoint(
        labelled.groupBy("lang", _pad_word("col").alias("word")).count()
    )
    totals = collect_small(
        word_counts.groupBy("lang").agg(F.sum("count").alias("words")),
        "languages",
        MAX_LANGUAGES,
    )
    corpus_sizes = {
        row["lang"]: row["words"]
        for row in sorted(totals, key=lambda row: (-row["words"], row["lang"]))
    }
    if not corpus_sizes:
        raise ValueError("no language sample has both a label and a text with letters")

    occurrences = word_counts.withColumn(
        "pattern", explode(array_append(_runs("word"), col("word")))
    )
    rates = [
        F.sum(when(col("lang") == lang, col("count")).otherwise(0)) / size
        for lang, size in corpus_sizes.items()
    ]
    pattern_rates = occurrences.groupBy("pattern").agg(
        array(*rates).alias("rates"), sum(rates).alias("total")
    )
    votes = transform(
        "rates", lambda rate: (_VOTE_SCALE * rate / col("total")).cast("long")
    )
    patterns = checkpoint(pattern_rates.select("pattern", votes.alias("votes")))
    row_count, size = patterns.agg(
        count("*"), F.sum(octet_length("pattern") + 8 * len(corpus_sizes))
    ).first()
    fits_broadcast = (
        row_count <= SMALL_TABLE_ROWS and size <= SMALL_TABLE_ROWS * SMALL_ROW_BYTES
    )
    return LanguageProfiles(list(corpus_sizes), patterns, fits_broadcast)


def detect_language(
    df: DataFrame, text: str, profiles: LanguageProfiles, name: str = "desc_lang"
) -> DataFrame:
    """Replace the ``text`` column with its detected language; null if the text has no letters or is a null token.

    The remaining columns must uniquely identify each row. Votes are aggregated map-side, so only one small row per
    text is shuffled.
    """
    key_cols = df.drop(text).columns
    words = df.select(
        *key_cols, explode_outer(_words(null_if_in(text, NULL_TOKENS))).alias("word")
    )
    scored_words = profiles.with_votes(
        words.select(*key_cols, _pad_word("word").alias("pattern")), "word_votes"
    )

    is_unseen = col("word_votes").isNull()
    ngram_count = sum(F.length("pattern") - (length - 1) for length in NGRAM_SIZES)
    ngrams = scored_words.select(
        *key_cols,
        "word_votes",
        when(is_unseen, ngram_count).otherwise(1).alias("shares"),
        explode_outer(when(is_unseen, _runs("pattern"))).alias("pattern"),
    )
    votes = coalesce("word_votes", "run_votes")
    vote_totals = (
        coalesce(F.sum(integer_divide(votes[index], col("shares"))), lit(0))
        for index in range(len(profiles.languages))
    )
    scores = profiles.with_votes(ngrams, "run_votes").groupBy(*key_cols)
    scores = scores.agg(
        array(*vote_totals).alias("tally"), count("shares").alias("voters")
    )
    best_position = array_position("tally", array_max("tally")).cast("int")
    language = when(col("voters") > 0, get(lit(profiles.languages), best_position - 1))
    return scores.select(*key_cols, language.alias(name))


def _words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase letter sequences. Uppercasing first equates forms such as German sharp s and SS."""
    return find_all(lower(upper(text)), r"\p{L}+")


def _pad_word(word: str) -> Column:
    return concat(lit("_"), word, lit("_"))


def _runs(word: str) -> Column:
    return concat(
        *(
            regexp_extract_all(word, lit(f"(?=(.{{{length}}}))."), 1)
            for length in NGRAM_SIZES
        )
    )
