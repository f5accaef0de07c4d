"""Reshaping helpers: union by name, single evaluation of expensive columns and flat aggregates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, explode

from friperie.functions.numbers import nan_to_null

_STATISTICS = {"min": F.min, "max": F.max, "mean": avg, "sum": F.sum, "count": count}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a plain column's expression into every filter on it, which would
    parse a payload several times. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.select("*", explode(array(expr)).alias(name))


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Compute per-group `statistics` of `columns` in one pass, named `{column}_{statistic}`.

    Supported statistics are min, max, mean, sum and count. NaN is treated as null.
    """
    agg_exprs = [
        _STATISTICS[statistic](nan_to_null(name)).alias(f"{name}_{statistic}")
        for name in columns
        for statistic in statistics
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
