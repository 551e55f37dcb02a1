"""Edge-case rows to append to the test tables. All of them, including the malformed payloads, are synthetic."""

import json
from datetime import UTC, datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from thumbcast.sources.schemas import TABLE_SCHEMAS

KEY = "odd_key-001"
OTHER_KEY = "odd_key-002"
THIRD_KEY = "odd_key-003"
MAX_LONG = 2**63 - 1
EARLY = datetime(2024, 1, 5, tzinfo=UTC)
LATE = datetime(2024, 1, 20, 23, 59, 59, 999_999, tzinfo=UTC)
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

TEXTS = (
    None,
    "",
    f" \t{WIDE_SPACE}\xa0",
    "N/A",
    "!!!!!!",
    "😀 😀😀 @ @x http <bias>",
    'one "quoted", part\\\r\nand\rmore\n',
    "NOT very SPLENDID but so ghastly!! but splendid",
    "SPLENDID GHASTLY",
    "splendid ghastly!",
    "...never, never (splendid)...",
    "splendid " * 3_000,
)
URLS = (
    f"'\"{KEY}\"'",
    f"{WIDE_SPACE}{KEY}\n",
    f"https://www.video.example/watch?v=&v={KEY}",
    "https://www.video.example/watch?v=odd%5Fkey%2D002",
    f"https://www.video.example/watch?v={KEY}x",
    f"https://www.video.example/{OTHER_KEY}//?v=short#v={KEY}",
    f"https://www.video.example/watch?v=%zz&v={KEY}",
    f"https://www.video.example/shorts/{KEY}.html",
    f"https://www.video.example/embed/{KEY}9",
    f"https://{KEY}",
    f"see https://vid.example/{THIRD_KEY} now",
    f"https://vid.example/{OTHER_KEY}?" + "x=1&" * 5_000,
)
DATES = (
    "31/02/2023 10:00",
    "29/2/2024 0:00",
    "1/1/2023 24:00",
    "1/1/2023 7:5",
    " 1/1/2023 7:05",
    "1/1/2023 7:05\n",
)


def _make_statistics_payload(**counts):
    return json.dumps({"items": [{"statistics": counts}, 7]})


STATISTICS_PAYLOADS = (
    _make_statistics_payload(
        viewCount=str(MAX_LONG), likeCount="-1", commentCount=str(MAX_LONG + 1)
    ),
    _make_statistics_payload(viewCount=5.0, likeCount=" 7", commentCount="+3"),
    _make_statistics_payload(viewCount="007", likeCount=-4, commentCount={"count": 1}),
    _make_statistics_payload(viewcount="9", likeCount=True, commentCount="12\n"),
    _make_statistics_payload(),
    _make_statistics_payload(viewCount="10") + " trailing",
    '{"items": [{"statistics": [1]}]}',
    '{"items": [null, {"statistics": {"viewCount": "1"}}]}',
    '[{"items": [{"statistics": {"viewCount": "1"}}]}]',
)


def _add_sequential_ids(id_column, rows, first=10**9):
    return [{**row, id_column: first + index} for index, row in enumerate(rows)]


def _make_prediction_row(model, dataset, actual, predicted):
    log_values = {"actual_log": actual / 100, "predicted_log": predicted / 100}
    return {
        "model_name": model,
        "dataset": dataset,
        "actual_raw": actual,
        "predicted_raw": predicted,
        **log_values,
    }


_REQUESTS = _add_sequential_ids(
    "request_id",
    [
        {
            "requested_at": LATE,
            "url": url,
            "payload": _make_statistics_payload(viewCount="10"),
        }
        for url in URLS
    ]
    + [
        {"requested_at": EARLY, "url": f"/{KEY}", "payload": payload}
        for payload in STATISTICS_PAYLOADS
    ],
)

EDGE_CASE_ROWS = {
    "videos": _add_sequential_ids(
        "row_index",
        [
            {},
            {"video_id": KEY, "view_count": 100},
            {
                "video_id": KEY,
                "view_count": 0,
                "likes": MAX_LONG,
                "dislikes": MAX_LONG,
                "title": "😀" * 51,
            },
            {
                "video_id": OTHER_KEY,
                "view_count": -5,
                "likes": -1,
                "dislikes": 1,
                "comment_count": -2,
            },
            {"video_id": "", "likes": 33, "dislikes": 67, "channel_title": THIRD_KEY},
            {"video_id": "nan", "likes": 67, "dislikes": 33},
            *({"video_id": url} for url in URLS),
            *({"video_id": "short", "description": text} for text in (*TEXTS, *URLS)),
            *({"video_id": KEY.upper(), "published_at": date} for date in DATES),
        ],
    ),
    "scored_comments": _add_sequential_ids(
        "line_id",
        [
            {"source_file": "odd + 100%.csv", **row}
            for row in (
                {},
                {"video_id": "", "compound": 0.5},
                *(
                    {
                        "video_id": OTHER_KEY,
                        "compound": score,
                        "pos": score,
                        "text": "x",
                    }
                    for score in (nan, inf, -inf)
                ),
                {"video_id": THIRD_KEY, "compound": 1.0, "text": " top "},
                *(
                    {"video_id": KEY, "compound": 0.05 * (-1) ** index, "text": text}
                    for index, text in enumerate(TEXTS)
                ),
                {"video_id": KEY.upper(), "compound": -1.0},
            )
        ],
    ),
    "comment_fetches": _add_sequential_ids(
        "fetch_id",
        [
            {"video_id": KEY, "fetched_at": LATE, "entries": [{"text": "ghastly"}]},
            {
                "video_id": KEY,
                "fetched_at": LATE,
                "entries": [None, *({"cid": "", "text": text} for text in TEXTS * 5)],
            },
            {"video_id": KEY, "fetched_at": EARLY, "entries": [{"text": "splendid"}]},
            {
                "video_id": OTHER_KEY,
                "fetched_at": EARLY,
                "entries": [{"text": "splendid"}],
            },
            {"video_id": OTHER_KEY, "fetched_at": LATE},
            {
                "video_id": THIRD_KEY,
                "fetched_at": LATE,
                "fetch_error": "",
                "entries": [{"text": "splendid"}],
            },
        ],
    ),
    "metadata_fetches": _add_sequential_ids(
        "fetch_id",
        [
            {"video_id": video_id, "fetched_at": fetched_at, "payload": payload}
            for video_id, fetched_at, payload in (
                (
                    KEY,
                    EARLY,
                    '{"duration": -12.9, "genre": "", "upload_date": "2024-01-22T00:00:00+14:00"}',
                ),
                *(
                    (KEY, LATE, invalid_payload)
                    for invalid_payload in (
                        "{ }",
                        "[]",
                        "null",
                        '{"duration": "1"',
                        '{"genre": "a"} {}',
                        "{'a': 1}",
                    )
                ),
                (
                    OTHER_KEY,
                    LATE,
                    '{"nested": {"duration": 5}, "Genre": "x", "upload_date": "2023-02-30"}',
                ),
                (
                    THIRD_KEY,
                    LATE,
                    '{"duration": " 1e2 ", "genre": "a,\\"b\\"\\r\\n", "upload_date": "2023"}',
                ),
            )
        ],
    ),
    "metadata_shards": [
        {
            "source_file": "odd + 100%.csv",
            "row_index": index,
            "video_id": key,
            "duration": duration,
            "genre": genre,
        }
        for index, key, duration, genre in (
            (-1, "", "0", "&#x1F600; &amp;amp;"),
            (-2, KEY, ".5", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"),
            (-2, KEY, ".5", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"),
            (-3, KEY, f"+1.{WIDE_SPACE}", "&nbsp;"),
            (-4, OTHER_KEY, "1e999", "none"),
            (-5, OTHER_KEY, "\N{ARABIC-INDIC DIGIT ONE}", "x"),
            (-6, OTHER_KEY, "7", "&#78;one"),
            (10**9, None, None, None),
            (10**9 + 1, KEY, "", "NA"),
        )
    ],
    "score_requests": _REQUESTS + _REQUESTS[:4],
    "training_videos": _add_sequential_ids(
        "row_no",
        [
            {},
            {
                "log_dislikes": nan,
                "avg_pos": inf,
                "duration": -inf,
                "channel_id": "",
                "genre_id": 99,
            },
            {"log_dislikes": 1.0, "avg_compound": -1.0, "age": -3, "channel_id": "😀"},
            *(
                {"likes": likes, "dislikes": dislikes}
                for likes, dislikes in (
                    (0, 0),
                    (3, 2),
                    (1, 4),
                    (0, 5),
                    (5, 0),
                    (-1, 3),
                    (4, -1),
                )
            ),
            *({"published_at": date} for date in DATES),
        ],
        first=-100,
    ),
    "past_predictions": _add_sequential_ids(
        "prediction_id",
        [
            _make_prediction_row("single", "train", 0.0, -3.0),
            _make_prediction_row("boosted", "train", 5.0, 1e12),
            *(
                _make_prediction_row("flat", dataset, 100.0, 70.0)
                for dataset in ("train", "validation") * 12
            ),
            *(
                _make_prediction_row("perfect", dataset, value, value)
                for dataset in ("train", "validation")
                for value in (-2.0, 500.0)
            ),
            {
                "model_name": "lopsided",
                "dataset": "test",
                "actual_class": 0,
                "predicted_class": 3,
            },
            {
                "model_name": "lopsided",
                "dataset": "test",
                "actual_class": 5,
                "predicted_class": 0,
            },
            {
                "model_name": "unusable",
                "dataset": "test",
                "actual_class": -1,
                "predicted_class": 0,
                "actual_log": nan,
            },
        ],
    ),
    "sentiment_lexicon": [
        {"token": "splendid", "kind": "word", "valence": 2.3},
        {"token": "ghastly", "kind": "word", "valence": -2.3},
        {"token": "more", "kind": "word"},
    ],
    "language_samples": _add_sequential_ids(
        "sample_id", [{}, {"lang": "xx"}, {"lang": "yy", "text": "123"}]
    ),
}


def write_tables_with_edge_cases(source_folder, folder):
    """Copy every table from ``source_folder`` into ``folder`` with its edge-case rows appended."""
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{source_folder}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), f"{folder}/{name}.parquet"
        )
    return str(folder)
