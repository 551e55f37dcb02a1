"""DuckDB SQL equivalents of the metadata shard jobs."""

from html.entities import name2codepoint

from thumbcast.plans.common_sql import parse_decimal, format_each, strip

_DECODED_GENRE = f"""
array_to_string(list_transform(regexp_extract_all({strip("genre")}, '(?s)&#?[A-Za-z0-9]+;|.'), lambda piece: coalesce(
    chr(CASE WHEN piece ILIKE '&#x%' THEN TRY_CAST('0x' || piece[4:-2] AS INT)
             WHEN piece LIKE '&#%' THEN TRY_CAST(piece[3:-2] AS INT)
             ELSE MAP {name2codepoint}[piece[2:-2]] END), piece)), '')"""

COMBINE_METADATA_SHARDS = f"""
SELECT video_id, duration, genre, dense_rank() OVER (ORDER BY genre) - 1 AS genre_id, row_index, source_file
FROM (
    SELECT nullif(video_id, '') AS video_id, {parse_decimal("duration")} AS duration, {_DECODED_GENRE} AS genre,
        row_index, source_file
    FROM metadata_shards)
WHERE duration IS NOT NULL AND genre NOT IN ('', 'nan', 'None')"""

_IS_MISSING_TEMPLATE = f"coalesce(lower({strip('{0}')}), '') IN ('', 'na', 'n/a', 'none', 'nan') AS no_{{0}}"

AUDIT_METADATA_SHARDS = f"""
SELECT source_file, count(*) AS total_rows, count(*) FILTER (no_genre) AS missing_genre,
    count(*) FILTER (no_duration) AS missing_duration, count(*) FILTER (no_genre AND no_duration) AS missing_both
FROM (SELECT source_file, {format_each(_IS_MISSING_TEMPLATE, ("genre", "duration"))} FROM metadata_shards) GROUP BY source_file"""
