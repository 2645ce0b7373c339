"""Tests for the LLM queries on realistic tables and for the end-to-end corpus pipeline."""

import hashlib
import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from adgauge.llm import queries
from adgauge.llm.segments import resolve_tokenizer_path
from adgauge.sources.files import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents, prose
from tests.llm.test_credentials import find_high_confidence_spans


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_filter_agrees_with_unseen_labels(spark, data_dir):
    labelled_df = queries.quality_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.6
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.02
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95


def test_round_trip_digests_match_sentencepiece(spark, data_dir, texts):
    reference = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    encoded = zip(texts, reference.encode(list(texts.values()), add_eos=True))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(queries.piece_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )


def test_packed_piece_checksums_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == (
        total_tokens := sum(map(len, ids_by_doc.values()))
    )
    assert len({row.sequence_id for row in rows}) <= 1.01 * total_tokens / 1024


def test_secret_digests_match_regex_reference(spark, data_dir, texts):
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_high_confidence_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = [prose(rng, 300) for _ in range(60)]
    # The noisy documents and the secret token are synthetic.
    noisy_texts = [prose(rng, 100).upper().replace(" ", "!! ") for _ in range(10)]
    text_before_secret = prose(rng, 100)
    dirty_texts = [
        clean_texts[0].replace(" ", "\n"),
        f"{clean_texts[1]} The end.",
        f"{text_before_secret} token=abc123xyz",
        *noisy_texts,
    ]
    make_documents(spark, clean_texts + dirty_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    ids_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    }
    assert decoded == dict(enumerate(clean_texts)) | {
        62: f"{text_before_secret} [REDACTED]"
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, name, rows):
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""), name
    )
    if name == "best_fit_packing":
        assert collect_multiset(
            result_df.where("piece = 0"), "doc_id"
        ) == collect_multiset(docs_df, "doc_id")
    else:
        expected_counts = {
            "quality_classifier": 6,
            "exact_dedup": 7,
            "minhash_near_dedup": 6,
            "secret_scan": 10,
        }
        assert result_df.dtypes == docs_df.dtypes and result_df.count() == (
            expected_counts[name] if rows else 0
        )
