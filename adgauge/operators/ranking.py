"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with their 1-based rank in column ``place``.

    Spark applies the limit on both sides of the shuffle, so a hot key sends at most ``n`` rows
    per input partition to its reducer.
    """
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, which should have no ties."""
    return top_n_per_key(df, keys, order_by, 1, place="_place").drop("_place")


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a lookup table so that the optimizer can infer that ``keys`` are unique.

    Spark can then eliminate a left join to it, including the scan, from any query that reads none of its columns.
    """
    return df.dropDuplicates(list(keys))
