"""String expressions. Whitespace means the Unicode White_Space property, which ``trim`` does not fully cover."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from thumbcast.functions.core import ColumnOrName, as_column

WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders written by spreadsheet and DataFrame tools.
NULL_TOKENS = ("NA", "N/A", "null", "None", "nan")


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Remove whitespace, or the given characters, from both ends."""
    return btrim(text, lit(characters))


def null_if_in(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Replace text that exactly matches one of ``tokens`` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text) if tokens else text


def has_content(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character (false for null)."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def is_present(text: ColumnOrName) -> Column:
    """Return true unless the text is null, blank or a null token."""
    return has_content(text) & ~as_column(text).isin(*NULL_TOKENS)


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; return null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def find_all(text: ColumnOrName, pattern: str) -> Column:
    """Return all regex matches as an array, which is empty for null input."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def to_single_line(text: ColumnOrName) -> Column:
    """Strip the text and replace each line feed with a space; null becomes the empty string."""
    return replace(strip(coalesce(text, lit(""))), lit("\n"), lit(" "))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points for display, appending an ellipsis if it was longer."""
    text = as_column(text)
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length), lit("..."))
    ).otherwise(text)


def social_tokens(text: ColumnOrName) -> Column:
    """Tokenize on whitespace, replacing mentions with ``@user`` and URLs with ``http``."""
    return transform(
        find_all(text, r"\P{IsWhite_Space}+"),
        lambda token: when(token.startswith("@") & (token != "@"), "@user")
        .when(token.startswith("http"), "http")
        .otherwise(token),
    )


def normalize_social_text(text: ColumnOrName) -> Column:
    """Normalize text for sentiment models by joining :func:`social_tokens` with single spaces."""
    return array_join(social_tokens(text), " ")
