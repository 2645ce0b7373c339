"""Builders for small test tables. Rows specify only the relevant columns; the rest use defaults."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, LongType, StringType

from adgauge.sources.schemas import TABLES
from adgauge.sources.tables import Sources


def day(number: int) -> date:
    """Return the given day of January 2026. Out-of-range numbers roll over into other months."""
    return date(2026, 1, 1) + timedelta(days=number - 1)


def timestamp_at(number: int, hour: float = 0) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=number - 1, hours=hour)


def on(number: int, **others) -> dict:
    """Build a funnel or ad row dated ``day(number)``."""
    return {"date_period": day(number), **others}


COMMON_DEFAULTS = {
    "customer_key": "A",
    "date_period": day(1),
    "date_load": timestamp_at(1, 9),
    "offer_id": "X",
}
TABLE_DEFAULTS = {
    "sales_funnel": {
        "revenue": 5000,
        "ordered_units": 5,
        "position_category": 100,
        "hits_view_search": 1000,
        "hits_tocart": 25,
        "conv_tocart": 1,
    },
    "ad_stats": {"expences": 10, "revenue": 100},
    "price_history": {"price": 1000, "created_at": timestamp_at(1, 8)},
    "unit_costs": {"sku": "X", "self_cost": 100},
    "recommendations": {
        "stats_date": day(1),
        "created_at": timestamp_at(2).replace(tzinfo=UTC),
    },
    "metric_uploads": {"stats_date": "2026-01-01"},
    "result_uploads": {
        "stats_date": "2026-01-01",
        "run_id": "run",
        "sent_at": timestamp_at(3).replace(tzinfo=UTC),
    },
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    table_spec = TABLES[name]
    records = []
    for row_id, row in enumerate(rows, 1):
        assert row.keys() <= table_spec.columns.keys()
        row_values = (
            {"id": row_id, "line_id": row_id}
            | COMMON_DEFAULTS
            | TABLE_DEFAULTS.get(name, {})
            | row
        )
        records.append(
            {
                column: _coerce_value(row_values.get(column, 1), data_type)
                for column, data_type in table_spec.columns.items()
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(table_spec.schema))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def sources(spark: SparkSession, **rows: list[dict]) -> Sources:
    """Build the seven source tables from the given rows. Unspecified tables are empty."""
    return Sources.load(lambda name: table(spark, name, *rows.get(name, [])))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every declared table to ``folder`` as Parquet and return the path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from arbitrary rows, inferring the schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def with_failing_partition(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with an appended partition that raises an error when evaluated."""
    first_field = rows.schema[0]
    return rows.union(
        rows.repartition(1).withColumn(
            first_field.name, raise_error("boom").cast(first_field.dataType)
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _coerce_value(value, data_type):
    if value is None:
        return None
    converters = {
        DecimalType: lambda number: Decimal(str(number)),
        LongType: int,
        StringType: str,
    }
    return converters.get(type(data_type), lambda x: x)(value)
