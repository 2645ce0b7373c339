"""Run snapshots partitioned by run ID. The IDs are free text, so they are sanitized for use in paths."""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    max_by,
    pmod,
    regexp_replace,
    sha2,
    substring,
    when,
    xxhash64,
)

from adgauge.operators.skew import get_shuffle_partitions, with_group_aggregates
from adgauge.sources.layouts import replace_partitions

# Characters not allowed in a run's folder name, and the fallback folder for an unusable run ID.
UNSAFE_CHARACTERS = r"[^a-zA-Z0-9_.-]+"
DEFAULT_RUN_FOLDER = "local"
# Names that are too long for the file system, or that Spark treats as hidden or reads as null.
INVALID_PARTITION_PATTERN = r"^.{201}|\._COPYING_$|^__HIVE_DEFAULT_PARTITION__$"
TRUNCATED_PREFIX_LENGTH = 100

LINES_PER_FILE = 250_000


def sanitize_run_id(run_id: str) -> str:
    """Convert ``run_id`` to a folder name that is safe from path traversal."""
    name = re.sub(UNSAFE_CHARACTERS, "_", run_id)
    return name if name.strip(".") else DEFAULT_RUN_FOLDER


def sanitize_run_id_column(run_id: Column) -> Column:
    """Return the column expression equivalent of ``sanitize_run_id``."""
    name = regexp_replace(run_id, UNSAFE_CHARACTERS, "_")
    return when(name.rlike("[^.]"), name).otherwise(DEFAULT_RUN_FOLDER)


def to_partition_value(folder: str) -> str:
    """Return ``folder`` if it is a valid partition value, otherwise its prefix plus a hash to avoid collisions."""
    if not re.search(INVALID_PARTITION_PATTERN, folder):
        return folder
    return f"{folder[:TRUNCATED_PREFIX_LENGTH]}~{hashlib.sha256(folder.encode()).hexdigest()}"


def to_partition_value_column(folder: Column) -> Column:
    """Return the column expression equivalent of ``to_partition_value``."""
    hashed_name = concat_ws(
        "~", substring(folder, 1, TRUNCATED_PREFIX_LENGTH), sha2(folder, 256)
    )
    return when(folder.rlike(INVALID_PARTITION_PATTERN), hashed_name).otherwise(folder)


def archive_runs(uploads_df: DataFrame, root: str) -> DataFrame:
    """Write each run's rows and ``folder`` name to ``<root>/run=<partition value>`` and return the full archive.

    Only the partitions of the given runs are overwritten. If several runs map to the same folder name,
    only the run with the highest ``line_id`` is kept.
    """
    runs_df = uploads_df.withColumn("folder", sanitize_run_id_column(col("run_id")))
    aggregates = {
        "last_run": max_by("run_id", "line_id"),
        "files": ceil(count("*") / LINES_PER_FILE),
    }
    latest_df = with_group_aggregates(
        runs_df, ["folder"], aggregates, spread_by="line_id"
    ).filter("run_id = last_run")
    # Most runs are tiny, so file count dominates the write cost. Distribute the files evenly across tasks.
    salted_df = latest_df.repartition(
        get_shuffle_partitions(uploads_df), "folder", pmod(xxhash64("line_id"), "files")
    )
    output_df = salted_df.drop(*aggregates).withColumn(
        "run", to_partition_value_column(col("folder"))
    )
    return replace_partitions(output_df, root, "run", keep_others=True).drop("run")


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return one row per snapshot with its run ID, row count and ``line_id`` range."""
    return archive_df.groupBy("folder", "run_id").agg(
        count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
