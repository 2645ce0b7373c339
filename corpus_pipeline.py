"""Build training sequences from raw documents: quality filtering, exact and near deduplication, redaction, packing.

Each stage takes a session, the previous stage's output and the data folder. Every stage except
the last preserves the input columns.

    spark-submit corpus_pipeline.py --data FOLDER --output FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from adgauge.llm import credentials, exact_dedup, near_dedup, packing, quality
from adgauge.llm.documents import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size
from adgauge.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus_table,
)
from adgauge.llm.segments import resolve_tokenizer_path
from adgauge.session import build_session
from adgauge.sources.files import materialize, workspace, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weakly supervised classifier, including those with null or blank text.

    Scoring is lazy and only runs when the result is written, so the reduced Arrow batch size stays set on the session.
    ``run`` restores the previous setting.
    """
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return quality.drop_low_quality(docs, quality.fit_scorer(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the redacted rows. No rows are dropped."""
    redacted_df = credentials.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = when(
        col("text").contains(credentials.REDACTED), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its position in a packed sequence."""
    chunks_df = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with workspace(spark) as materialize_temp, limit_arrow_batch_size(spark):
        for name, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    write_parquet(packing.build_sequences(run(build_session(), args.data)), args.output)


if __name__ == "__main__":
    main()
