"""Tests for exact deduplication against a reference that groups by normalised text."""

import hashlib
import re
from itertools import pairwise
from random import Random

import duckdb
import numpy as np
import pyarrow as pa

from adgauge.definitions import build_sql_definition
from adgauge.llm.exact_dedup import (
    find_chunk_boundaries,
    drop_exact_duplicates,
    exact_duplicates,
)
from adgauge.llm.queries import exact_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    prose,
)


def split_into_chunks(text: str, chunk_bytes: int) -> list[bytes]:
    data = text.encode()
    boundaries = find_chunk_boundaries(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), chunk_bytes
    )
    return [data[start:end] for start, end in pairwise(boundaries)]


def test_insertion_changes_only_nearby_chunks():
    text = prose(Random(1), 5000)
    before = split_into_chunks(text, 256)
    after = split_into_chunks("A new opening. " + text, 256)
    assert b"".join(before) == text.encode() and len(before) > 50
    assert len(set(after) - set(before)) <= 3


def test_chunk_size_is_bounded_without_content_defined_boundaries():
    assert max(map(len, split_into_chunks("a" * 100_000, 256))) <= 8 * 256


def test_duplicate_groups_match_grouping_by_normalised_text(spark):
    random = Random(2)
    passages = [prose(random, 60) for _ in range(3)]
    separators = [" ", "  ", "\n", "\r\n\t", "\xa0"]
    texts = [
        random.choice(separators).join(random.choices(passages, k=random.randint(1, 3)))
        for _ in range(300)
    ]
    texts += [
        f" {passages[0]}",
        f"\n\n{passages[0]}",
        passages[0].upper(),
        f"{passages[0]}!",
    ]
    normalised = [re.sub(r"[\x20\x09-\x0d]+", " ", text) for text in texts]
    expected = {
        (
            doc_id,
            keep_id := normalised.index(text),
            normalised.count(text),
            doc_id == keep_id,
            digest,
        )
        for doc_id, text in enumerate(normalised)
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
    }
    result = exact_duplicates(make_documents(spark, texts), chunk_bytes=64)
    assert (
        set(
            collect_multiset(
                result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, f"{LONG_TEXT}x")]
    )
    assert collect_multiset(
        exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == dict.fromkeys(
        [
            *[
                (1, 1, 3, True),
                (2, 1, 3, False),
                (None, 1, 3, False),
                (3, 3, 1, True),
                (None, None, 1, True),
            ],
            *[(4, 4, 2, True), (4, 4, 2, False), (4, 4, 1, True), (-5, -5, 1, True)],
            *[(6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True)],
        ],
        1,
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "row") == {
        (doc_id, "row"): 1 + (doc_id == 4) for doc_id in (1, 3, 4, None, -5, 6, 8)
    }


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_sql_definition(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql(build_sql_definition("exact_duplicate_groups"))
        )
    assert_same_rows(exact_duplicate_groups(spark, data_dir), expected)


def test_duplicates_split_across_tasks_form_one_group(spark):
    texts = [
        f"Copied text {doc_id % 2}." if doc_id < 80 else f"Text {doc_id} alone."
        for doc_id in range(100)
    ]
    result = exact_duplicates(
        make_documents(spark, texts).repartition(8, "doc_id"), copies_per_task=2
    )
    assert collect_multiset(result, "keep_id", "group_size") == {
        (0, 40): 40,
        (1, 40): 40,
    } | {(n, 1): 1 for n in range(80, 100)}
