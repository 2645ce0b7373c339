"""DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adgauge.llm.text import BLOCK_BYTES, blocks
from adgauge.operators.components import connected_components
from adgauge.operators.skew import broadcast_if_small, with_group_aggregates
from adgauge.session import setting
from adgauge.sources.files import materialize

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Join key that matches results to input rows without shuffling the text, even with null or duplicate ids.
ROW_KEY = ("doc_id", "text_hash")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly under 4 MiB, so the last row of a batch rarely overflows into a block of its own.
BATCH_BYTES = 4_000_000


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` with nulls as empty strings, and any ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``ROW_KEY``."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def fold(folds: int) -> Column:
    """Assign a fold as the CRC-32 of the decimal ``doc_id`` modulo ``folds``, a split other tools can reproduce."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for actions run in this context. Rows are never split.

    Spark's default batches hold up to 64 MB, and each running task keeps several off-heap copies of one.
    """
    return setting(spark, BATCH_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to NumPy or Arrow arrays."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused, and would otherwise hold memory freed by Arrow and NumPy through later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``, computed by ``func`` one block of texts at a time."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, block_bytes):
            yield {
                **{name: block[name] for name in passthrough_schema.names},
                **func(block["text"]),
            }

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(added_schema)]),
    )


def with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``, given the edges in ``links`` (``a``, ``b``)."""
    labels = connected_components(links.withColumn("graph", lit(0)), "graph").drop(
        "graph"
    )
    labelled = rows.join(materialize(labels, "components"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def select_group_representatives(
    rows: DataFrame, group_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``keep_id`` (the smallest id in the row's group), ``group_size`` and a ``kept`` flag.

    Exactly one row per group is flagged as kept. Null ids sort last, and the unique column ``row`` breaks ties.
    """
    sort_key = struct(isnull(id_column).alias("unnamed"), id_column, "row")
    aggregates = {"keeper": F.min(sort_key), "group_size": count("*")}
    annotated = with_group_aggregates(rows, [group_column], aggregates, spread_by="row")
    decision_columns = {
        "keep_id": col("keeper")[id_column],
        "kept": col("keeper.row") == col("row"),
    }
    return annotated.withColumns(decision_columns).drop("keeper")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows flagged as kept in ``decisions`` (``ROW_KEY``, ``kept``), preserving all columns.

    Texts are not shuffled as long as the dropped keys are small enough to broadcast. If rows share both
    id and text and were not all kept, at most one of them is retained.
    """
    outcomes = decisions.groupBy(*ROW_KEY).agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("one")
    )
    dropped = materialize(
        outcomes.where("NOT all").select(struct(*ROW_KEY).alias("key"), "one"),
        "dropped",
    )
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    retained = keyed_docs.join(broadcast_if_small(dropped), "key", "left_anti")
    if not (duplicate_keys := dropped.where("one")).isEmpty():
        retained = retained.union(
            keyed_docs.join(
                broadcast_if_small(duplicate_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return retained.select("document.*")
