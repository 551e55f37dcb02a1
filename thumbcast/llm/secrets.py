"""Detect and redact secrets: regex matches, plus literals assigned to sensitive names in code or configuration."""

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    size,
    struct,
    transform,
    when,
)

from thumbcast.columns import quoted
from thumbcast.functions.core import ColumnOrName, first_match
from thumbcast.llm.assignments import find_assigned_literals
from thumbcast.llm.batches import map_texts, whole_text

# (kind of secret, regex that captures the secret in its last group, minimum secret length).
BASE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
BASE_KINDS = tuple(kind for kind, _, _ in BASE_PATTERNS)
LITERAL = "literal"

# How strongly a word in an identifier, or two adjacent words concatenated, indicates that its value is a secret.
NAME_WEIGHTS = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "credential", "credentials"), 1.0
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("passwords", "secrets", "apikeys"), 0.9),
    **dict.fromkeys(("token", "pwd", "authorization", "bearer"), 0.9),
    **dict.fromkeys(("pass", "pw", "auth"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.5),
}
# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
DESCRIPTIVE_ENDINGS = frozenset(
    "algorithm count dir enabled endpoint env expiry field file format header hint id index label len length limit "
    "method name path pattern policy prefix prompt regex size timeout ttl type uri url".split()
)
# Placeholder values: template variables, masked values, and dummy values such as "changeme".
PLACEHOLDER = (
    r"(?i)^(?:[$%#]?[<\[{(].*[>\]})]s?|\$\w+|%\w+%?|[x*._ -]+|(?:bearer|basic) ?(?:[$]?[<{].*)?"
    r"|none|null|nil|true|false|undefined|todo|change_?me|(?:your|example|dummy|placeholder|redacted)(?:[ _-].*)?)$"
)
_IDENTIFIER = r"^(?:[\p{L}_.-]+\p{Punct}*|[A-Za-z_]\w*(?:\.[a-z_]+\d?)++)$"
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, match_start: int, name: string, weight: double, "
    "content: string, quoted: boolean, length: int>>"
)


def scan_secrets(
    docs: DataFrame,
    *,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the kind, start, end, target name and score of each detected secret.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start and then by kind: assign, access,
    hex, literal. The first three are regex matches, which may overlap and always score 1. A literal is included if it
    is assigned to a sensitive name, directly or through constants, scores at least ``threshold`` and is not contained
    in a regex span. The full text is scanned in linear time, without a shuffle.

    ``match_start`` is the offset of the full match: the keyword for an assignment, otherwise the span's start.

    Null and empty texts have no spans. Duplicate rows and null ids are scanned like any other row, empty input
    returns an empty result, and other columns are ignored.
    """
    candidates_df = docs.select(
        col(id_column).alias("doc_id"),
        _candidates_column(text_column).alias("candidates"),
    )
    return candidates_df.select(
        "doc_id", _score_and_filter_spans(col("candidates"), threshold).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    *,
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
    text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``scan_secrets`` with ``mask``, preserving all rows and columns.

    Overlapping spans are merged into one mask. Texts without secrets, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _mask_spans(text, text_spans, mask) if text_spans else None
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    rows_df = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"), col(text_column).alias("text")
    )
    scanned_df = scan_secrets(rows_df, threshold=threshold, id_column="row")
    row = col("doc_id")
    # Only texts that contain a secret are serialized to the Python worker a second time.
    text_to_redact = when(size("spans") > 0, whole_text(row[text_column]))
    text = coalesce(
        arrow_udf(redact_batch, "string")(text_to_redact, "spans"), row[text_column]
    )
    return scanned_df.select(
        *(
            (text if name == text_column else row[name]).alias(name)
            for name in docs.columns
        )
    )


@lru_cache(maxsize=4096)
def name_weight(name: str) -> float:
    """Score from 0 to 1 how strongly a name such as ``dbPassword`` or ``AWS_SECRET_ACCESS_KEY`` indicates a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_ENDINGS or "public" in words:
        return 0.0
    return max(
        NAME_WEIGHTS.get(word, 0.0) for word in (*words, *map("".join, pairwise(words)))
    )


def _score_and_filter_spans(candidates: Column, threshold: float) -> Column:
    def score_candidate(candidate: Column) -> Column:
        score = when(
            candidate["kind"] == LITERAL,
            candidate["weight"] * _plausibility_score(candidate),
        ).otherwise(1.0)
        span_fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "name")
        )
        match_start = coalesce(candidate["match_start"], candidate["start"])
        return struct(
            *span_fields, score.alias("score"), match_start.alias("match_start")
        )

    return F.filter(
        transform(candidates, score_candidate), lambda span: span["score"] >= threshold
    )


def _plausibility_score(candidate: Column) -> Column:
    """Score from 0 to 1 how closely a literal resembles a secret or part of one."""
    content = candidate["content"]
    has_letter_and_digit = content.rlike(r"\d") & content.rlike(r"\p{L}")
    return first_match(
        [
            (
                (candidate["length"] < 6)
                | content.rlike(PLACEHOLDER)
                | ~content.rlike(r"[\p{L}\d]"),
                0.0,
            ),
            (~candidate["quoted"] & content.rlike(_IDENTIFIER), 0.2),
            (content.rlike(r"\s") & ~has_letter_and_digit, 0.5),
            (has_letter_and_digit & (candidate["length"] >= 16), 1.0),
            (has_letter_and_digit, 0.9),
        ],
        0.7,
    )


def _candidates_column(text: ColumnOrName) -> Column:
    return map_texts(
        text,
        lambda texts: [_find_candidates(content) for content in texts.to_pylist()],
        _CANDIDATES_SCHEMA,
    )


def _find_candidates(text: str) -> list[dict]:
    candidates = [
        {
            "kind": kind,
            "start": match.start(match.lastindex),
            "end": match.end(),
            "match_start": match.start(),
        }
        for kind, pattern, min_length in BASE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    candidates.sort(key=lambda span: span["start"])
    starts = [span["start"] for span in candidates]
    running_max_ends = list(
        accumulate((span["end"] for span in candidates), max, initial=0)
    )
    for name, literal, length in find_assigned_literals(text, name_weight):
        if running_max_ends[bisect_right(starts, literal.start)] < literal.end:
            target = {"name": name, "weight": name_weight(name), "length": length}
            candidates.append(
                {
                    "kind": LITERAL,
                    "content": text[literal.start : literal.end],
                    **literal._asdict(),
                    **target,
                }
            )
    return sorted(candidates, key=lambda span: span["start"])


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], mask]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
