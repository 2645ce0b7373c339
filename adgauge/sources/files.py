"""File and Parquet helpers for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from adgauge.session import setting, create_local_df

Materializer = Callable[[DataFrame, str], DataFrame]

# Spark adds this file to a folder once every task of the write has committed.
SUCCESS_MARKER = "_SUCCESS"
# Sidecar file that stores the table's bucket count.
BUCKET_METADATA_FILE = "_buckets"
# Matches every entry that a completed or interrupted Spark write leaves in its output folder.
SPARK_OUTPUT_PATTERN = (
    r"part-\d+.*|\w+=.*|_SUCCESS|_buckets|_temporary|\.spark-staging-.*"
)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker."""
    fs, marker_path = get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a missing success marker, for folders built by several writes or with markers disabled."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as the settings of a run."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Write ``text`` under ``path`` unless a value already exists, and return the stored value.

    The file is written to a staging folder that is then renamed, so readers never see a partial write.
    If a writer loses the race, its folder ends up nested inside the existing one and is ignored.
    """
    if (existing_text := read_text(spark, f"{path}/claim")) is not None:
        return existing_text
    staging_dir = f"{path}-{uuid.uuid4().hex}"
    write_text(spark, f"{staging_dir}/claim", text)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.rename(get_fs_and_path(spark, staging_dir)[1], hadoop_path)
    return read_text(spark, f"{path}/claim")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read the text file at ``path``, or return ``None`` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that all executors can access.

    Its parent is a new folder under ``spark.checkpoint.dir`` that is deleted when the application exits.
    """
    scratch_dir = f"{_get_checkpoint_dir(spark)}/adgauge-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{label}"


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output.

    Raises:
        FileExistsError: ``path`` contains something that Spark did not write, so it is probably the wrong path.
    """
    names = list_names(frame.sparkSession, path)
    if unexpected := [
        name for name in names if not re.fullmatch(SPARK_OUTPUT_PATTERN, name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]!r}"
        )
    return frame.write.mode("overwrite")


def write_parquet(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as Parquet and return a DataFrame that reads it back."""
    get_overwrite_writer(frame, path).options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_bucketed(
    frame: DataFrame,
    path: str,
    count: int,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    **options: str,
) -> DataFrame:
    """Like ``write_parquet``, but write ``count`` sorted buckets so later operations on ``keys`` avoid a shuffle.

    ``frame`` should be partitioned to match the buckets. Otherwise, e.g. after salting a skewed key, a bucket
    has several files, and the table is read unbucketed so that they are not combined into one partition.
    """
    spark = frame.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = (
            get_overwrite_writer(frame, path)
            .bucketBy(count, *keys)
            .sortBy(*sort_columns)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.saveAsTable(
            table_name, "parquet", path=_qualify_path(spark, path), **options
        )
    bucket_ids = [
        match[1]
        for file in list_names(spark, path)
        if (match := re.match(r"part-.*_(\d+)\.", file))
    ]
    if not bucket_ids:
        # For an empty DataFrame, only an unbucketed write produces a file with the schema.
        write_parquet(create_local_df(spark, [], frame.schema), path, **options)
    elif len(bucket_ids) == len(set(bucket_ids)):
        write_text(spark, f"{path}/{BUCKET_METADATA_FILE}", str(count))
    mark_complete(spark, path)
    return read_bucketed(spark, path, keys)


def read_bucketed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read the Parquet table at ``path``, bucketed by ``keys`` if ``write_bucketed`` recorded a bucket count."""
    unbucketed_df = spark.read.parquet(path)
    num_buckets = read_text(spark, f"{path}/{BUCKET_METADATA_FILE}")
    if not num_buckets:
        return unbucketed_df
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, truncating lineage in a way that survives executor loss."""
    return write_parquet(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for large intermediate results that are only read inside the block.

    The tables are deleted on exit, and each table's shuffle files are cleaned up as soon as it is written.
    """
    workspace_dir = new_scratch_path(spark, "workspace")

    def materialize_temp(frame: DataFrame, label: str) -> DataFrame:
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            return write_parquet(frame, f"{workspace_dir}/{label}-{uuid.uuid4().hex}")

    try:
        yield materialize_temp
    finally:
        delete_owned_folder(spark, workspace_dir)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files.

    A table is needed because Spark only reads bucketing metadata from its catalog.
    """
    table_name = f"adgauge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adgauge-"))
    return sc.getCheckpointDir()
