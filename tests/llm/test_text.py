"""The vectorised text helpers agree with plain Python."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adgauge.llm.text import BLOCK_ROWS, Words, blocks


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\r\x0b\x0c\x00\xa0é", max_size=40), min_size=1))
def test_words_are_the_runs_between_ascii_white_space(texts):
    expected = [
        [word.encode() for word in re.findall(r"[^\x20\x09-\x0d]+", text)]
        for text in texts
    ]
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    spellings = words.spellings().to_pylist()
    assert [
        spellings[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(spellings))
        == len(set(words.hashes()))
        == len(set(zip(spellings, words.hashes())))
    )


def test_blocks_are_bounded_and_lose_nothing():
    texts = ["ab"] * 7 + ["x" * 50] + [""] * (BLOCK_ROWS + 1)
    parts = [
        block["text"].to_pylist()
        for block in blocks([pa.record_batch({"text": texts})], max_bytes=10)
    ]
    assert [len(part) for part in parts] == [5, 2, 1, BLOCK_ROWS, 1]
    assert sum(parts, []) == texts
