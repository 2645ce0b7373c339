"""Key columns for each table grain.

A SKU can move between sellers, so the seller is part of every key. ``sku`` comes first because
Spark's sorter resolves most comparisons using only a prefix of the first sort key.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SELLER = "customer_key"
DAY = "stats_date"
SKU_KEY = ["sku", SELLER]
SKU_DAY_KEY = [*SKU_KEY, DAY]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` present in ``df``. Caller-supplied tables may lack the seller or a metric column."""
    columns = set(df.columns)
    return [name for name in names if name in columns]
