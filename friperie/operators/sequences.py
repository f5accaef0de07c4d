"""Window operations over each key's ordered rows, split into blocks to spread hot keys over tasks.

Each block is its own window partition. Only one or two rows per block are then shuffled to the
per-key window that combines the blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from friperie.functions.expressions import ColumnOrName, sort_order
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.sources.scratch import materialize

MAX_WINDOW_ROWS = 2_000
_ID_BLOCK_BITS = 16


def id_block(serial_id: ColumnOrName) -> Column:
    """Return a `block` expression that groups a serial id into ranges of 65,536 consecutive ids."""
    return shiftright(serial_id, _ID_BLOCK_BITS)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the key's preceding rows.

    `block` must not decrease as `order` increases.
    """

    def lag_non_null(
        partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *sort_order(order_by, descending)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(value_col, ignorenulls=True).over(preceding_window)

    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    last_by = min_by if descending else max_by
    last_value = last_by(value_col, when(col(value_col).isNotNull(), struct(*order)))
    blocks = df.groupBy(*block_keys).agg(last_value.alias(value_col))
    carried_values = blocks.select(
        *block_keys, lag_non_null(keys, ["_block"]).alias("_carried")
    )
    df = df.withColumn(output_col, lag_non_null(block_keys, order))
    df = join_lookup(df, carried_values, block_keys, nulls_match=True)
    return df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_block", "_carried"
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Like `with_previous`, but add the first non-null `value_col` among the following rows."""
    return with_previous(df, keys, order, block, value_col, output_col, descending=True)


def build_validity_periods(
    df: DataFrame,
    key: str,
    order: tuple[str, str],
    block: Column,
    value_cols: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into SCD Type 2 periods.

    `order` names the time column and a tie-breaker; among rows with the same time, the one with the
    highest tie-breaker is kept. The result has a 1-based `version`, `valid_from`, `valid_to` (null
    for the current period) and `row_count`.

    Non-skewed keys need one shuffle. Hot keys, with more than `max_window_rows` rows, are split by
    `block`, which must not decrease as the time increases.
    """
    time_col, tie_breaker = order

    def deduplicate(subset: DataFrame) -> DataFrame:
        return keep_latest(subset, [key, time_col], [tie_breaker], value_cols)

    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > max_window_rows), "hot-keys"
    )
    regular_df = join_lookup(
        df, hot_keys, [key], "left_anti", nulls_match=True
    ).repartition(key)
    periods = _periods_in_one_window(deduplicate(regular_df), key, time_col, value_cols)
    if hot_keys.isEmpty():
        return periods
    hot_df = join_lookup(df, hot_keys, [key], "left_semi", nulls_match=True)
    return periods.unionByName(
        _periods_by_block(deduplicate(hot_df), key, time_col, block, value_cols)
    )


def _has_changed(value_cols: Sequence[str], window: WindowSpec) -> Column:
    state = struct(*value_cols)
    return ~state.eqNullSafe(lag(state).over(window))


def _periods_in_one_window(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = count("*").over(unbounded_window) - row_number().over(window) + 1
    flagged = df.withColumns(
        {"_opens": _has_changed(value_cols, window), "_rest": remaining_rows}
    )
    return flagged.filter("_opens").select(
        key,
        row_number().over(window).cast("bigint").alias("version"),
        *value_cols,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
        (col("_rest") - lead("_rest", default=0).over(window)).alias("row_count"),
    )


def _periods_by_block(
    df: DataFrame, key: str, time_col: str, block: Column, value_cols: Sequence[str]
) -> DataFrame:
    def flag_change(window: WindowSpec) -> Column:
        return _has_changed(value_cols, window).cast("int")

    block_window = Window.partitionBy(key, "_block").orderBy(time_col)
    runs = (
        df.withColumn("_block", block)
        .withColumn("_run", F.sum(flag_change(block_window)).over(block_window))
        .groupBy(key, "_block", "_run", *value_cols)
        .agg(F.min(time_col).alias(time_col), count("*").alias("row_count"))
        .withColumn("_next", lead(time_col).over(block_window))
    )
    is_first_run = col("_run") == 1
    is_last_run = col("_next").isNull()

    # Only a block's first and last run can be part of a period that spans blocks.
    key_window = Window.partitionBy(key).orderBy(time_col)
    version_increment = when(is_first_run, flag_change(key_window)).otherwise(
        col("_run") - 1
    )
    boundary_runs = runs.filter(is_first_run | is_last_run).withColumns(
        {
            "version": F.sum(version_increment).over(key_window),
            "valid_to": coalesce("_next", lead(time_col).over(key_window)),
        }
    )
    boundary_periods = boundary_runs.groupBy(key, "version", *value_cols).agg(
        F.min(time_col).alias("valid_from"),
        max_by("valid_to", time_col).alias("valid_to"),
        F.sum("row_count").alias("row_count"),
    )

    first_runs = boundary_runs.filter(is_first_run & ~is_last_run).select(
        key, "_block", "version"
    )
    interior = join_lookup(
        runs.filter(~is_first_run & ~is_last_run), first_runs, [key, "_block"], "inner"
    )
    interior = interior.withColumns(
        {
            "version": col("version") + col("_run") - 1,
            "valid_from": time_col,
            "valid_to": "_next",
        }
    )
    return boundary_periods.unionByName(interior.select(*boundary_periods.columns))
