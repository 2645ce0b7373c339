"""Small synthetic corpora for the tests."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adgauge.session import create_local_df

FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is", "it", "was", "for"]
SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ter",
    "sha",
    "vu",
    "ren",
    "dé",
    "pli",
    "os",
    "wen",
    "gar",
    "ñu",
    "bel",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "row",
    "node",
    "key",
    "document",
    "score",
    "kept",
    "text_hash",
    "spans",
    "ids",
    "length",
    "toxic",
    "a.b",
]


def words(random: Random, count: int) -> list[str]:
    """Generate a random mix of ``count`` function words and synthetic words."""

    def generate_word() -> str:
        return "".join(random.choices(SYLLABLES, k=random.randint(2, 4)))

    return [
        random.choice(FUNCTION_WORDS) if random.random() < 0.35 else generate_word()
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate random sentences totaling about ``count`` words."""
    return " ".join(
        " ".join(words(random, random.randint(6, 14))).capitalize() + "."
        for _ in range(count // 10)
    )


LONG_TEXT = prose(Random(0), 600_000)
# Covers null and duplicate IDs; null, empty and blank texts; a duplicate row; and a text longer than any block.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "One repeated row of a few words."),
    (4, "One repeated row of a few words."),
    (4, "Another text under the same id."),
    (None, "A text without an id."),
    (None, None),
    (-5, "Ünïcödé 😀 文字 \x00   <s> <|endoftext|>"),
    (6, LONG_TEXT),
]


def make_documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (ID, text) pairs or texts numbered from 0, adding columns to test name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = create_local_df(spark, pairs, "doc_id bigint, text string")
    extra_columns = [
        lit(None if i % 2 else name).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return docs.select("*", *extra_columns).coalesce(num_partitions)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the lowest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
