"""DuckDB reference queries for the collection jobs."""

from thumbcast.plans.common_sql import (
    VIDEO_ID_PATTERN,
    WHITESPACE_CHARS,
    parse_decimal,
    format_each,
    strip,
)
from thumbcast.plans.text_sql import explode_entries, with_sentiment_scores

_KEY_COLUMNS = (
    "video_id",
    "title",
    "channel_id",
    "channel_title",
    "published_at",
    "description",
)
_METADATA_FIELDS = ("title", "author_id", "views", "duration", "genre", "upload_date")


def _extract_or_null(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, '{pattern}', 1), '')"


def _exact_key(text: str) -> str:
    return _extract_or_null(text, f"^({VIDEO_ID_PATTERN})$")


def _strict_key(text: str) -> str:
    patterns = (
        f"[?&]v=({VIDEO_ID_PATTERN})",
        rf"vid\.example/({VIDEO_ID_PATTERN})",
        rf"/(?:shorts|embed)/({VIDEO_ID_PATTERN})(?:[/?#]|$|\b)",
    )
    return f"coalesce({_exact_key(strip(text))}, {', '.join(_extract_or_null(strip(text), pattern) for pattern in patterns)})"


def _url_key(text: str) -> str:
    unquoted = f"""trim({strip(text)}, '"''')"""
    url_pattern = f"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#{WHITESPACE_CHARS}]+([^?#{WHITESPACE_CHARS}]*)(?:[?]([^#{WHITESPACE_CHARS}]*))?(?:#[^{WHITESPACE_CHARS}]*)?$"
    query_param = f"list_filter(string_split(regexp_extract({unquoted}, '{url_pattern}', 2), '&'), lambda p: p LIKE 'v=_%')[1][3:]"
    last_segment = f"list_filter(string_split(regexp_extract({unquoted}, '{url_pattern}', 1), '/'), lambda s: s <> '')[-1]"
    return f"coalesce({_exact_key(unquoted)}, {_exact_key(f'TRY(url_decode({query_param}))')}, {_exact_key(last_segment)})"


LOOSE_KEY = _extract_or_null("url", f"(?:v=|/)({VIDEO_ID_PATTERN})")

EXTRACT_VIDEO_KEYS = f"""
SELECT DISTINCT request_id, {_strict_key("url")} AS strict_key, {_url_key("url")} AS url_key, {LOOSE_KEY} AS loose_key
FROM score_requests"""

VIDEO_WORK_LIST = f"""
WITH cells AS (
    SELECT row_index, unnest([{", ".join(_KEY_COLUMNS)}]) AS cell, unnest({list(_KEY_COLUMNS)}) AS source_column,
        unnest(range({len(_KEY_COLUMNS)})) AS place
    FROM videos
),
keyed AS (
    SELECT * FROM (SELECT *, {_url_key("cell")} AS video_id FROM cells) WHERE video_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY row_index)
)
SELECT video_id, min(row_index) AS first_row, arg_min(source_column, row_index) AS source_column
FROM keyed GROUP BY 1"""


def _parse_count(field: str) -> str:
    return f"coalesce(TRY_CAST(regexp_extract(counts ->> '{field}', '^-?[0-9]+$') AS BIGINT), 0)"


PARSE_STATISTICS = f"""
SELECT DISTINCT request_id, {_parse_count("viewCount")} AS view_count, {_parse_count("likeCount")} AS likes,
    {_parse_count("commentCount")} AS comment_count
FROM (SELECT request_id, json_extract(TRY_CAST(payload AS JSON), '$.items[0].statistics') AS counts FROM score_requests)
WHERE json_type(counts) = 'OBJECT'"""

_LATEST_FETCH_FILTER = "QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"

LATEST_COMMENT_SCORES = with_sentiment_scores(
    explode_entries(
        f"SELECT video_id, entries[1:50] AS entries FROM comment_fetches WHERE fetch_error IS NULL {_LATEST_FETCH_FILTER}"
    )
)

COLLECT_COMMENT_SENTIMENT = f"""
SELECT * REPLACE (replace({strip("coalesce(text, '')")}, chr(10), ' ') AS text)
FROM ({LATEST_COMMENT_SCORES}) SEMI JOIN ({VIDEO_WORK_LIST}) USING (video_id)"""

LATEST_METADATA = f"""
SELECT video_id, true AS fetched, {format_each("body ->> '{0}' AS {0}", _METADATA_FIELDS)}
FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM metadata_fetches)
WHERE json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 {_LATEST_FETCH_FILTER}"""

UPLOAD_MICROSECONDS = r"""
CASE WHEN regexp_full_match(upload_date, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN epoch_us(TRY_CAST(upload_date AS TIMESTAMP))
    WHEN regexp_full_match(upload_date, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN epoch_us(TRY_CAST(upload_date AS TIMESTAMPTZ)) END"""

LATEST_VIDEO_METADATA = f"""
SELECT video_id, title, author_id, TRY_CAST(trunc({parse_decimal("views")}) AS BIGINT) AS views,
    TRY_CAST(trunc({parse_decimal("duration")}) AS BIGINT) AS duration, genre,
    make_timestamp({UPLOAD_MICROSECONDS}) AS upload_date
FROM ({LATEST_METADATA})"""

_METADATA_LOOKUP = f"""
SELECT * FROM (SELECT row_index, coalesce({", ".join(map(_strict_key, _KEY_COLUMNS))}) AS video_id FROM videos)
LEFT JOIN ({LATEST_METADATA}) USING (video_id)"""

COLLECT_VIDEO_METADATA = f"SELECT row_index, video_id, duration, genre FROM ({_METADATA_LOOKUP}) WHERE video_id IS NOT NULL"

METADATA_ERROR_LOG = f"""
WITH looked_up AS ({_METADATA_LOOKUP})
SELECT row_index, 'UNKNOWN' AS video_id, 'no_key' AS reason FROM looked_up WHERE looked_up.video_id IS NULL
UNION ALL SELECT row_index, video_id, 'fetch_failed' FROM looked_up WHERE video_id IS NOT NULL AND fetched IS NULL
UNION ALL SELECT row_index, video_id, 'duration_missing' FROM looked_up WHERE fetched AND duration IS NULL
UNION ALL SELECT row_index, video_id, 'genre_missing' FROM looked_up WHERE fetched AND genre IS NULL"""

RESUME_METADATA_COLLECTION = f"""
WITH kept AS (
    SELECT row_index, video_id, duration, genre FROM metadata_shards
    WHERE video_id <> '' AND duration <> '' AND genre <> ''
    QUALIFY row_number() OVER (PARTITION BY row_index
        ORDER BY source_file DESC, video_id DESC, duration DESC, genre DESC) = 1
),
fresh AS (SELECT * FROM ({COLLECT_VIDEO_METADATA}) ANTI JOIN kept USING (row_index))
SELECT *, 'kept' AS origin FROM kept
UNION ALL SELECT *, if(row_index IN (SELECT row_index FROM metadata_shards), 'updated', 'inserted') FROM fresh
UNION ALL SELECT DISTINCT row_index, NULL, NULL, NULL, 'unresolved'
    FROM metadata_shards ANTI JOIN kept USING (row_index) ANTI JOIN fresh USING (row_index)"""
