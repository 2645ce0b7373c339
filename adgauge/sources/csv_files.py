"""Lossless CSV I/O with RFC 4180 quoting. Preserves whitespace, microseconds, and null versus empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adgauge.sources.files import get_overwrite_writer

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default formats truncate to milliseconds.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as CSV and return a DataFrame that reads it back.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    writer = get_overwrite_writer(frame, path).options(
        **DIALECT, **TIME_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, lineSep="\n")
    return read_csv(frame.sparkSession, path, frame.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_separator: str | None = "\n",
) -> DataFrame:
    """Read CSV files with a header, failing on malformed records or a header that does not match ``schema``.

    Without a schema, types are inferred in an extra pass, and a code such as ``007`` is parsed as a
    number. Pass ``line_separator=None`` to auto-detect the separator, which also normalizes line breaks
    inside quoted fields.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Spark reads both empty fields and nullValue as null, so use a sentinel that cannot occur in the data.
    reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, lineSep=line_separator
    )
