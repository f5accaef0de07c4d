"""Deduplicate rows by key.

Each map task reduces its input to one row per key before the shuffle, so skewed keys add no extra
cost. Spark does this through partial aggregation or, for a window filtered to its first row,
through a partial `WindowGroupLimit` in the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from friperie.functions.expressions import ColumnOrName, sort_order


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` (default: all) from the last row per key when sorted by `order`.

    Any `aggregates` are computed over all rows of each key in the same pass. That pass copies the
    selected columns for every row, so use it with a few columns rather than a whole table.
    """
    return _deduplicate_by_key(rows, keys, order, columns, aggregates, last=True)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key when sorted by `order`. See `keep_latest` for details."""
    return _deduplicate_by_key(rows, keys, order, columns, aggregates, last=False)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None,
    aggregates: dict[str, Column],
    last: bool,
) -> DataFrame:
    if columns is None:
        columns = [
            name for name in rows.columns if name not in keys and name not in aggregates
        ]
    if not aggregates:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*sort_order(order, last))
        )
        return (
            rows.withColumn("_place", row_number)
            .filter("_place = 1")
            .select(*keys, *columns)
        )
    agg_func = max_by if last else min_by
    selected_row = agg_func(struct(*columns), struct(*order)).alias("_chosen")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_chosen.*", *aggregates)
    )
