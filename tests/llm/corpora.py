"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row score kept lines line number label size words length place component n_words "
    "toxic emptied contaminated n_tokens start carried_2 with.dot"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate reproducible random words, with negligible overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(random_text(1000 + line, 20) for line in range(2000))
# Null and duplicate ids, a duplicate row, and null, empty, blank, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, random_text(4, 30)),
    (4, random_text(4, 30)),
    (5, random_text(5, 30)),
    (5, random_text(6, 30)),
    (None, random_text(7, 30)),
    (None, None),
    (6, "\x00 12 😀   …"),
    (7, LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame. Omitted columns are null."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` not already in ``df``."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def make_edge_case_documents_df(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    """Create documents from ``EDGE_CASE_ROWS`` and ``extra_rows``, with conflicting columns."""
    return with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )


def reference_connected_components(
    n_nodes: int, edges: set[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (node, degree, smallest node in its component) for each node in ``range(n_nodes)``."""
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (node, sum(node in edge for edge in edges), labels[node])
        for node in range(n_nodes)
    ]
