"""The column vocabulary: counters, scores, feature sets and the other names that inputs give to them."""

import re
from collections.abc import Iterable, Sequence

TARGET = "log_dislikes"
COUNTERS = ("view_count", "likes", "dislikes", "comment_count")
PUBLIC_COUNTERS = ("view_count", "likes", "comment_count")
LOG_COUNTERS = tuple(f"log_{name}" for name in PUBLIC_COUNTERS)
SENTIMENT_SCORES = ("pos", "neu", "neg", "compound")
MEAN_SENTIMENT_SCORES = tuple(f"avg_{name}" for name in SENTIMENT_SCORES)
IDENTIFIERS = ("row_index", "row_no", "video_id", "channel_id", "published_at")

# Model inputs, in the column order of the training table.
BASE_FEATURES = (
    "age",
    "avg_compound",
    "avg_neg",
    "avg_neu",
    "avg_pos",
    "comment_count",
    "comment_sample_size",
    "likes",
    "log_comment_count",
    "log_likes",
    "log_view_count",
    "no_comments",
    "view_count",
    "view_like_ratio",
)
ALL_FEATURES = (*BASE_FEATURES, "log_view_like_ratio", "duration", "genre_id")
NUMERIC_COLUMNS = ("dislikes", TARGET, *ALL_FEATURES)

# Named feature sets. Tree models take the counters as they are, linear models their logarithms.
_CORE_FEATURES = (
    "avg_compound",
    "avg_pos",
    "avg_neg",
    "comment_sample_size",
    "no_comments",
    "view_like_ratio",
    "age",
)
_EXTENDED_FEATURES = (*_CORE_FEATURES, "avg_neu", "desc_lang")
FEATURE_TIERS = {
    "tier1": PUBLIC_COUNTERS,
    "tier2_tree": (*PUBLIC_COUNTERS, *_CORE_FEATURES),
    "tier2_linear": (*LOG_COUNTERS, *_CORE_FEATURES),
    "tier3_tree": (*PUBLIC_COUNTERS, *_EXTENDED_FEATURES),
    "tier3_linear": (*LOG_COUNTERS, *_EXTENDED_FEATURES),
    "all": (*PUBLIC_COUNTERS, *LOG_COUNTERS, *_EXTENDED_FEATURES),
}

# Columns computed from dislikes. They, and their logarithms, would give the answer away.
TARGET_DERIVED = (
    "dislikes",
    "like_dislike_score",
    "ld_score_ohe",
    "view_dislike_ratio",
    "dislike_like_ratio",
    "engagement_rate",
    "percentage_dislikes",
    "likes_pct",
    "approval_class",
)

# The usual header names for each column, best first. Case is ignored.
COLUMN_ALIASES = {
    "row_no": ("row_no", "row_index"),
    "video_id": ("video_id", "video id", "videoid", "videoid_str", "video.id", "id"),
    "duration": (
        "duration",
        "video_duration",
        "length",
        "duration_seconds",
        "duration_sec",
    ),
    "genre_id": (
        "genre_id",
        "genreid",
        "genre id",
        "genre",
        "category_id",
        "categoryid",
    ),
    "text": ("text", "comment", "comment_text", "content", "message", "body"),
    "likes": ("likes", "likecount", "like_count", "like"),
    "dislikes": ("dislikes", "dislikecount", "dislike_count", "dislike"),
    "likes_pct": ("likes_pct", "likes_percentage", "like_percentage"),
    "target": (TARGET, "dislikes"),
}

# Patterns that mark a column when it has none of the usual names, best first.
NAME_PATTERNS = {
    "video_id": ("video.*id|id.*video",),
    "text": ("text", "(comment|body)(?!s?_?(id|index|count))"),
    "target": ("dislike",),
}


def derives_from_target(name: str) -> bool:
    """Whether a column is computed from dislikes."""
    return name.removeprefix("log_") in TARGET_DERIVED


def filter_usable_features(names: Iterable[str]) -> list[str]:
    """The names that are neither identifiers nor computed from dislikes."""
    return [
        name
        for name in names
        if name not in IDENTIFIERS and not derives_from_target(name)
    ]


def find_column(
    available: Sequence[str], role: str, *, guess: bool = False
) -> str | None:
    """The column that plays ``role``: by its usual names or, with ``guess``, by the words in its name."""
    matches = [
        name
        for usual in COLUMN_ALIASES.get(role, (role,))
        for name in available
        if name.lower() == usual.lower()
    ]
    for pattern in NAME_PATTERNS.get(role, ()) if guess else ():
        matches += [name for name in available if re.search(pattern, name.lower())]
    return matches[0] if matches else None


def resolve_column(
    available: Sequence[str], role: str, given: str | None = None
) -> str:
    """The ``given`` column, or else the best guess for ``role``; an error if there is none."""
    renamed_on_loading = given and given not in available and find_column([given], role)
    found = (
        given
        if given and not renamed_on_loading
        else find_column(available, role, guess=True)
    )
    if found not in available:
        raise ValueError(f"no {given or role} column among: {', '.join(available)}")
    return found


def require_columns(
    available: Sequence[str], needed: Iterable[str], table: str = "the input"
) -> None:
    """Fail, naming them all, if any needed columns are absent."""
    absent = [name for name in needed if name not in available]
    if absent:
        raise ValueError(f"{table} lacks the columns: {', '.join(absent)}")


def quoted(name: str) -> str:
    """A name from a file header, protected from being read as a nested field."""
    return "`" + name.replace("`", "``") + "`"
