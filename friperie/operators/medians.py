"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
)

from friperie.operators.joins import join_lookup
from friperie.sources.scratch import checkpoint

MAX_DISTINCT_VALUES = 1_000_000
# Log-scale bins have a relative width under 1%; fewer than 200,000 cover all finite doubles.
_BANDS_PER_LOG_UNIT = 128


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_distinct: int = MAX_DISTINCT_VALUES,
) -> DataFrame:
    """Compute the `median` and `value_count` of each group's non-null values, which must be finite.

    Spark's built-in `median` holds a group's values in a single task's memory. This builds a
    histogram instead and finds the median from its cumulative counts. With more than
    `max_distinct` distinct values, coarse bins narrow the search before values are sorted.
    """
    non_null_df = df.filter(col(column).isNotNull())
    histogram = checkpoint(
        non_null_df.groupBy(*keys, column).agg(count("*").alias("weight"))
    )
    if histogram.agg(approx_count_distinct(column)).first()[0] <= max_distinct:
        median_entries = _middle_entries(_with_totals(histogram, keys), keys, column)
    else:
        bin_id = signum(column) * floor(log1p(F.abs(column)) * _BANDS_PER_LOG_UNIT)
        histogram = histogram.withColumn("_band", bin_id)
        bin_keys = [*keys, "_band"]
        bins = histogram.groupBy(*bin_keys).agg(F.sum("weight").alias("weight"))
        bins = _middle_entries(_with_totals(bins, keys), keys, "_band").drop("weight")
        candidates = join_lookup(histogram, bins, bin_keys, "inner", nulls_match=True)
        median_entries = _middle_entries(candidates, bin_keys, column)
    return median_entries.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), avg(column).alias("median")
    )


def _with_totals(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    total = F.sum("weight").over(Window.partitionBy(*keys))
    return histogram.withColumns({"value_count": total, "below": lit(0)})


def _middle_entries(
    histogram: DataFrame, keys: Sequence[str], sort_column: str
) -> DataFrame:
    """Return each group's one or two entries with at most half the total weight on either side."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_below = col("below")
    weight = col("weight")
    total = col("value_count")
    histogram = histogram.withColumn(
        "below", weight_below + F.sum(weight).over(window) - weight
    )
    return histogram.filter(
        (weight_below * 2 <= total) & ((weight_below + weight) * 2 >= total)
    )
