"""Skew-tolerant joins against lookup tables with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import least


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed key in `df` across tasks.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed partitions. However, it
    only splits them if both sides come directly from a shuffle, and it leaves a skewed partition intact, even in
    a broadcast join, if a downstream operator relies on the join's partitioning. Masking the partitioning before
    and after the join avoids both limitations.
    """
    return _mask_partitioning(
        df.join(_mask_partitioning(lookup_df, keys), list(keys), how), keys
    )


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression to hide the existing partitioning from the planner."""
    return df.withColumns({key: least(key, key) for key in keys})
