"""Read and filter the source tables as DataFrames."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adgauge.functions.dates import timestamp_ntz_literal
from adgauge.keys import SELLER
from adgauge.sources.schemas import TABLES


def read_table(
    spark: SparkSession, data_dir: str, name: str, seller: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    schema = TABLES[name].schema
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    # Spark moves partition columns to the end, so restore the declared column order.
    return filter_by_seller(
        df if df.columns == schema.names else df.select(*schema.names), seller
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables from ``data_dir`` into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def filter_by_seller(df: DataFrame, seller: str | None) -> DataFrame:
    """Return the rows that exactly match ``seller``, or all rows if it is ``None``."""
    return df if seller is None else df.filter(col(SELLER) == seller)


class Sources(NamedTuple):
    """The seven source tables used to compute recommendations."""

    sales_funnel: DataFrame
    ad_stats: DataFrame
    price_history: DataFrame
    unit_costs: DataFrame
    products: DataFrame
    categories: DataFrame
    sellers: DataFrame

    @classmethod
    def load(cls, read: Callable[[str], DataFrame]) -> "Sources":
        """Load each table by calling ``read(name)``."""
        return cls(*map(read, cls._fields))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the tables from a folder of Parquet data."""
        return cls.load(lambda name: read_table(spark, data_dir, name))

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.sales_funnel.sparkSession

    def loads(self) -> dict[str, DataFrame]:
        """Return the tables that have a load timestamp column, keyed by name."""
        return {
            name: df for name, df in self._asdict().items() if TABLES[name].loaded_at
        }

    def for_seller(self, seller: str | None) -> "Sources":
        """Filter the tables that have a seller column to ``seller``. The predicate is pushed down to each scan."""
        seller_tables = {
            name: df
            for name, df in self._asdict().items()
            if SELLER in TABLES[name].columns
        }
        return self._replace(
            **{name: filter_by_seller(df, seller) for name, df in seller_tables.items()}
        )

    def loaded_before(self, cutoff: datetime) -> "Sources":
        """Keep only the rows loaded before ``cutoff``. Tables without a load timestamp are not filtered."""
        filtered_tables = {
            name: df.filter(col(TABLES[name].loaded_at) < timestamp_ntz_literal(cutoff))
            for name, df in self.loads().items()
        }
        return self._replace(**filtered_tables)
