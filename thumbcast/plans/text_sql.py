"""DuckDB SQL equivalents of the text processing jobs."""

from thumbcast.plans.common_sql import NULL_TOKENS, format_each, strip, words


def with_sentiment_scores(query: str) -> str:
    """Build SQL that adds the four lexicon-based sentiment scores to a query with a ``text`` column."""
    return rf"""
WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({query})),
tokens AS (
    SELECT text_no, unnest(kept) AS written, generate_subscripts(kept, 1) AS place
    FROM (
        SELECT text_no, list_filter(
            list_transform({words("text")}, lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
            lambda w: length(w) >= 2) AS kept
        FROM texts)
),
context AS (
    SELECT text_no, place, coalesce(CASE WHEN kind = 'word' AND isfinite(valence) THEN valence END, 0) AS base,
        written = upper(written) AND written <> lower(written)
            AND bool_or(regexp_matches(written, '\p{{Ll}}')) OVER whole AS shouted,
        min(CASE WHEN lower(written) = 'but' THEN place END) OVER whole AS contrast,
        [lag(kind, 1) OVER along, lag(kind, 2) OVER along, lag(kind, 3) OVER along] AS earlier
    FROM tokens LEFT JOIN sentiment_lexicon ON token = lower(written)
    WINDOW whole AS (PARTITION BY text_no), along AS (PARTITION BY text_no ORDER BY place)
),
valued AS (
    SELECT text_no,
        (base + sign(base) * (if(shouted, 0.733, 0) + 0.293 * (
            if(earlier[1] = 'booster', 1, 0) + if(earlier[2] = 'booster', 0.95, 0) + if(earlier[3] = 'booster', 0.9, 0)
        ))) * pow(-0.74, len(list_filter(earlier, lambda k: k = 'negation')))
        * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS v
    FROM context
),
sums AS (
    SELECT text_no, sum(v) AS total, sum(if(v > 0, v + 1, 0)) AS p, sum(if(v < 0, 1 - v, 0)) AS n, count_if(v = 0) AS z
    FROM valued GROUP BY text_no
),
stressed AS (
    SELECT texts.* EXCLUDE (text_no), z, 0.292::DOUBLE * least(length(text) - length(replace(text, '!', '')), 4) AS e,
        if(abs(total) < 1e-9, 0, total + sign(total) * e) AS s,
        p + if(p - n >= 1e-9, e, 0) AS up, n + if(n - p >= 1e-9, e, 0) AS down
    FROM texts LEFT JOIN sums USING (text_no)
)
SELECT * EXCLUDE (z, e, s, up, down), coalesce(up / (up + down + z), 0) AS pos, coalesce(z / (up + down + z), 0) AS neu,
    coalesce(down / (up + down + z), 0) AS neg, coalesce(s / sqrt(s * s + 15), 0) AS compound
FROM stressed"""


def explode_entries(query: str) -> str:
    """Build SQL that explodes a query's ``entries`` array into one row per element, with its ``comment_index``."""
    return f"""
SELECT * EXCLUDE (entry), entry.cid, entry.author, entry.time_ago, entry.votes, entry.text
FROM (SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS comment_index, unnest(entries) AS entry
      FROM ({query}))"""


def _has_text(column: str) -> str:
    return f"coalesce({strip(column)} <> '' AND {column} NOT IN {NULL_TOKENS}, false)"


SCORE_COMMENT_TEXT = f"""
SELECT fetch_id, comment_index, pos, neu, neg, compound
FROM ({with_sentiment_scores(explode_entries("SELECT fetch_id, entries FROM comment_fetches"))})"""

_DESCRIPTIONS = f"""
SELECT row_index, video_id, CASE WHEN {_has_text("description")} THEN description END AS text
FROM videos WHERE {_has_text("video_id")}"""

SCORE_DESCRIPTIONS = f"""
SELECT row_index, video_id, neg, if(text IS NULL, 1, neu) AS neu, pos, compound FROM ({with_sentiment_scores(_DESCRIPTIONS)})"""

_SOCIAL_TOKENS = f"""
list_transform({words("text")},
    lambda w: CASE WHEN w LIKE '@_%' THEN '@user' WHEN w LIKE 'http%' THEN 'http' ELSE w END)"""

NORMALIZE_COMMENT_TEXT = f"""
SELECT line_id, video_id, comment_index, coalesce(array_to_string({_SOCIAL_TOKENS}, ' '), '') AS text
FROM scored_comments"""

_CLASSES = ("negative", "neutral", "positive")

CLASSIFY_COMMENTS = f"""
WITH logits AS (
    SELECT line_id, {format_each(
        "coalesce(sum(w_{0}), 0) + coalesce((SELECT w_{0} FROM token_weights WHERE token = '<bias>'), 0) AS {0}",
        _CLASSES,
    )}
    FROM (SELECT line_id, unnest({_SOCIAL_TOKENS}) AS token FROM scored_comments) LEFT JOIN token_weights USING (token)
    GROUP BY line_id
),
odds AS (
    SELECT *, greatest(negative, neutral, positive) AS top, {format_each("exp({0} - top)", _CLASSES, " + ")} AS total
    FROM logits
)
SELECT line_id, video_id, comment_index, {format_each("exp({0} - top) / total AS sentiment_{0}", _CLASSES)},
    CASE {format_each("WHEN {0} = top THEN '{0}'", _CLASSES, " ")} ELSE 'empty' END AS sentiment_pred,
    1 / total AS sentiment_pred_score
FROM scored_comments LEFT JOIN odds USING (line_id)"""
