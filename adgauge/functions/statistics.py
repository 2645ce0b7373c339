"""Statistical aggregates that return null on degenerate input instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def has_variation(value: Column | str) -> Column:
    """Check for at least two distinct values in a group. Computed variance is not reliably 0 for constants."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), stddev_product)
    )
