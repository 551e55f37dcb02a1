"""Small synthetic corpora for the tests."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import create_map, lit

from thumbcast.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "an be co da el fi gu ha in jo ka lu me no or pa ré si tu ül ve wo".split()

# Column names that the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "size",
        "n_tokens",
        "ids",
        "start",
        "shard",
        "kept",
        "score",
        "spans",
        "fingerprint",
        "label",
    ),
    *(
        "component_id",
        "vertex",
        "_salt",
        "count",
        "tokenizer",
        "epoch",
        "group",
        "step",
        "digest",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=120):
    """Generate synthetic text with roughly the compression ratio of natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in full_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def reference_component_ids(ids, edges):
    """Return the smallest non-null id in each vertex's connected component. Vertices are indices into ``ids``."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    result = {}
    for start in range(len(ids)):
        if start not in result:
            visited, frontier = {start}, {start}
            while (
                frontier := {
                    neighbor for vertex in frontier for neighbor in neighbors[vertex]
                }
                - visited
            ):
                visited |= frontier
            result |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [result[vertex] for vertex in range(len(ids))]


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_DOCUMENTS = [
    (1, prose(1), "en", "web"),
    (2, prose(2, 400), "fr", "books"),
    (2, prose(2, 400), "fr", "books"),
    (3, None, "en", "web"),
    (4, "", None, "web"),
    (5, " \t\r\n\x0b\x0c", "en", None),
    (6, LONG_TEXT, "en", "books"),
    (7, prose(1), None, None),
    (
        -8,
        "ÉCOLE École\xa0ÄB \x00 😀 日本語 x \x1c\x85 <|endoftext|> it's  Two\n\n lines ",
        "en",
        "Web",
    ),
    (None, prose(9), "en", "web"),
    (None, None, None, None),
    (2**62, "one", "en", ""),
]
