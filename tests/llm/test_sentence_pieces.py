"""Tests for SentencePiece encoding and decoding against the reference library."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adgauge.llm import segments
from adgauge.llm.queries import PIECE_MODEL
from adgauge.llm.sentence_pieces import PieceCodec, decode, encode, round_trip
from adgauge.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents

# Serialized protobuf fields that set the model type to unigram and enable whitespace collapsing, respectively.
AS_UNIGRAM = bytes.fromhex("1202 1801")
SQUEEZING = bytes.fromhex("1a02 2001")
TEXTS = st.lists(
    st.text() | st.text(" ▁ab.\n\r=-é😀𠀀", max_size=150), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def model():
    return segments.resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(
    scope="module", params=[b"", SQUEEZING], ids=["as_published", "squeezing"]
)
def pair(request, model):
    model_proto = model.read_bytes() + request.param
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
@example(
    [
        "",
        " ",
        " " * 300,
        "=" * 1001,
        "a" * 49,
        "international" * 200,
        "<s></s><unk><0x41>",
        "�",
    ]
)
def test_encode_matches_sentencepiece(pair, texts):
    codec, reference = pair
    ids = codec.encode(pa.array(texts), add_begin=True, add_end=True)
    assert ids.to_pylist() == reference.encode(texts, add_bos=True, add_eos=True)
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
@example([[198, 1, 172], [], [1, 28_705, 264], [35, 264], [0, 264], []])
def test_decode_matches_sentencepiece_for_arbitrary_ids(pair, sequences):
    codec, reference = pair
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]


def test_full_cache_does_not_affect_encoding(pair, monkeypatch):
    monkeypatch.setattr(segments, "CACHE_BYTES", 100)
    codec, reference = pair
    for start in range(0, 200, 20):
        texts = [
            " ".join(
                "word" + chr(97 + i % 26) * (i % 7) for i in range(start, start + 40)
            )
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_rejects_non_bpe_model(model):
    with pytest.raises(ValueError, match="BPE"):
        PieceCodec(model.read_bytes() + AS_UNIGRAM).encode(
            pa.array(["internationalisation is unbelievable"])
        )


def test_edge_case_rows_round_trip(spark, model):
    reference = SentencePieceProcessor(model_file=str(model))
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    rows = round_trip(docs_df, model, add_end=True).toArrow().to_pylist()
    assert [(row["doc_id"], row["decoded"]) for row in rows] == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert all(
        row["ids"] == reference.encode(row["decoded"], add_eos=True) for row in rows
    )
    assert collect_multiset(
        decode(encode(docs_df, model), model), "doc_id", "text"
    ) == collect_multiset(docs_df.fillna("", ["text"]), "doc_id", "text")


def test_null_ids_are_skipped(spark, model):
    encoded_df = create_local_df(
        spark, [(1, None), (2, [264, None, 287])], "doc_id bigint, ids array<bigint>"
    )
    assert collect_multiset(decode(encoded_df, model), "doc_id", "text") == {
        (1, ""): 1,
        (2, "a b"): 1,
    }


def test_empty_table(spark, model):
    assert decode(encode(make_documents(spark, []), model), model).count() == 0
