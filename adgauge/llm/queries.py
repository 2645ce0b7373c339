"""Entry points that run the corpus operators with production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from adgauge.llm import (
    credentials,
    embedding_dedup,
    exact_dedup,
    language_model,
    near_dedup,
    packing,
    quality,
    sentence_pieces,
    toxicity,
)
from adgauge.llm.documents import fold
from adgauge.llm.segments import resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read_corpus_table(spark, data_dir)
    return quality.score_quality(docs, quality.fit_scorer(docs))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.round_trip(
        read_corpus_table(spark, data_dir), model_path, add_end=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus, holding out one of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = fold(7).eqNullSafe(2)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the ``labels`` table, holding out one of five folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = fold(5).eqNullSafe(0)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return near_dedup.find_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component at a cosine similarity of at least 0.9."""
    return embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence finding counts by kind, a digest of those findings, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*credentials.HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and offset, with a CRC32 checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, data_dir),
        tokenizer_path,
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative kept from its group of exact duplicates."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )
