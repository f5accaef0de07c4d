"""Joins that handle skewed keys.

No broadcast hints are used. Spark broadcasts a side whose measured size is below
`spark.sql.autoBroadcastJoinThreshold` and uses a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

MAX_INLINE_ROWS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with few rows per key.

    A lookup usually comes straight from a `groupBy` on the join keys. A plain join would reuse
    that partitioning, preventing adaptive query execution (AQE) from splitting skewed partitions
    of `df`. A null-safe comparison forces a new shuffle on both sides, which AQE can split. Only
    the output of another `join_lookup` on the same keys retains its partitioning, so materialize
    such an input first.
    """
    if not nulls_match:
        for key in keys:
            lookup = lookup.filter(col(key).isNotNull())
            if how in ("inner", "left_semi"):
                df = df.filter(col(key).isNotNull())
    renames = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key).eqNullSafe(col(name)) for key, name in renames.items()]
    return df.join(lookup.withColumnsRenamed(renames), join_conditions, how).drop(
        *renames.values()
    )


def join_with_suffixes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Inner join on `keys`, suffixing overlapping non-key columns with `_x` and `_y`."""
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(keys)
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_columns})
    right = right.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_columns}
    )
    return join_lookup(left, right, keys, "inner", nulls_match)


def cross_join_dimension(
    df: DataFrame, dimension: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join `df` with a dimension table, such as a taxonomy.

    A dimension with at most `max_inline_rows` rows is exploded inline, avoiding a join or shuffle.
    A larger one is split into hash buckets, which are joined in separate tasks.
    """
    row_count = dimension.count()
    if row_count <= max_inline_rows:
        entries = dimension.agg(collect_list(struct("*"))).scalar()
        return df.withColumn("_entries", entries).select(
            *df.columns, inline("_entries")
        )
    num_buckets = row_count // max_inline_rows + 1
    bucketed = dimension.withColumn(
        "_slice", pmod(F.hash(*dimension.columns), lit(num_buckets))
    )
    replicated = df.withColumn(
        "_slice", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return replicated.join(bucketed, "_slice").drop("_slice")
