"""Per-key reductions with map-side partial aggregation, so each task shuffles few rows for a hot key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from restframe.functions.arrays import ColumnOrName


@dataclass(frozen=True)
class MergeSpec:
    """An associative per-key merge, defined declaratively so that it can be stored with a table.

    Columns in `totals` use the given SQL aggregate. All other columns come from the single row that maximizes the
    SQL expressions in `highest`, or minimizes those in `lowest`. Merged rows can be merged again.
    """

    keys: Sequence[str]
    highest: Sequence[str] = ()
    lowest: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, rows: DataFrame) -> DataFrame:
        order_by = [expr(expression) for expression in self.highest or self.lowest]
        return _reduce_by_key(
            rows, self.keys, order_by, max_by if self.highest else min_by, self.totals
        )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest."""
    return _reduce_by_key(rows, keys, order_by, max_by, {})


def _reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    select_row: Callable[..., Column],
    totals: Mapping[str, str],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    aggregates = [expr(aggregate).alias(name) for name, aggregate in totals.items()]
    if value_cols:
        aggregates.append(
            select_row(struct(*value_cols), struct(*order_by)).alias("_row")
        )
    reduced = rows.groupBy(*keys).agg(*aggregates)
    return reduced.select(
        *(f"_row.{name}" if name in value_cols else name for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a one-based row number in `place`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)
