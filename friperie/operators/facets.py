"""Search facet aggregations: value counts, numeric statistics and range counts."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
)

STATISTICS = {"count": count, "min": F.min, "max": F.max, "sum": F.sum, "avg": avg}


def value_counts(
    df: DataFrame, fields: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `listing_count` for each non-null `value` of each `field` in a single pass."""
    map_args = [arg for name in fields for arg in (lit(name), col(name).cast("string"))]
    field_values = create_map(*map_args).cast("map<string,string>")
    return (
        df.select(*keys, explode(field_values).alias("field", "value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "field", "value")
        .agg(count("*").alias("listing_count"))
    )


def numeric_stats(df: DataFrame, field: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `listing_count` and the count, min, max, sum and avg of a field's non-null values."""
    aggregates = [agg_func(field).alias(name) for name, agg_func in STATISTICS.items()]
    return df.groupBy(*keys).agg(count("*").alias("listing_count"), *aggregates)


def range_counts(
    df: DataFrame, field: str, starts: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `listing_count` for each [`start`, `end`) range, including empty ranges.

    Each range ends at the next start; the last has no upper bound.
    """
    if not starts or list(starts) != sorted(set(starts)):
        raise ValueError("ranges need ascending starts")
    value, ranges = col(field), []
    for start, end in zip_longest(starts, starts[1:]):
        in_range = (value >= start) if end is None else (value >= start) & (value < end)
        ranges.append(
            struct(
                lit(start).cast("bigint").alias("start"),
                lit(end).cast("bigint").alias("end"),
                count_if(in_range).alias("listing_count"),
            )
        )
    counts = df.groupBy(*keys).agg(array(*ranges).alias("ranges"))
    return counts.select(*keys, inline("ranges"))
