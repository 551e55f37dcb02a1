"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
VIDEO_ID_PATTERN = "[A-Za-z0-9_-]{11}"
NULL_TOKENS = "('NA', 'N/A', 'null', 'None', 'nan')"
HAS_VOTES = "likes >= 0 AND dislikes >= 0 AND (likes > 0 OR dislikes > 0)"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{0}", name) for name in names)


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    """Return SQL that splits the text on whitespace into a list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE_CHARS}]+')"


def finite_or_null(value: str) -> str:
    """Return SQL that casts the value to a double, or yields null if it is not finite."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def parse_decimal(text: str) -> str:
    """Return SQL that parses the text as a finite decimal number, or yields null if it is invalid."""
    number = finite_or_null(f"TRY_CAST({strip(text)} AS DOUBLE)")
    return rf"CASE WHEN regexp_full_match({strip(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {number} END"


def parse_day_first_timestamp(text: str) -> str:
    """Return SQL that parses a day/month/year hour:minute timestamp, or yields null if it is invalid."""
    pattern = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%d/%m/%Y %H:%M') END"


def stacked(
    columns: Iterable[str], table: str = "training_videos", keep: str = ""
) -> str:
    """Return SQL that unpivots to ``(column_name, value)`` plus ``keep`` expressions; non-finite values become null."""
    return format_each(
        f"SELECT '{{0}}' AS column_name, {finite_or_null('{0}')} AS value, {keep} FROM {table}",
        columns,
        " UNION ALL ",
    )


def histogram(query: str, group_by: str) -> str:
    """Return SQL that bins the query's non-null ``value`` column into 50 equal-width bins per group."""
    return f"""
WITH present AS (SELECT * FROM ({query}) WHERE value IS NOT NULL),
ranges AS (
    SELECT {group_by}, count(*) AS n, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM present GROUP BY ALL
),
counts AS (
    SELECT {group_by}, least(floor(50 * (value - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS found
    FROM present JOIN ranges USING ({group_by}) GROUP BY ALL
)
SELECT {group_by}, bin, lo + bin * (hi - lo) / 50 AS bin_low, (hi - lo) / 50 AS bin_width,
    coalesce(found, 0) AS value_count, value_count / (n * bin_width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING ({group_by}, bin)"""
