"""Ranking, pagination and top-N without moving a whole table or skewed group to one partition.

Every `order` must be a total ordering, so end it with a unique column as a tie-breaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from friperie.functions.expressions import ColumnOrName, constant, sort_order
from friperie.functions.numbers import floor_div
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import checkpoint

# Pages up to this rank use a per-partition top-N; deeper pages need a global ranking.
MAX_TOP_ROWS = 10_000
# Maximum number of a group's top-N candidates that may be shuffled to a single task.
MAX_TOP_CANDIDATES = 1_000_000
_SALT_BUCKETS = 256


def with_rank(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Sort `df` and add a global 1-based row number as `name`.

    Rows are range-partitioned and numbered within each partition. Per-partition counts are
    collected to offset those numbers into global ranks. The checkpoint fixes the sampled range
    boundaries, so counts and rows stay consistent even if tasks are retried.
    """
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = checkpoint(df.orderBy(*order).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    rank_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_rank = 1
    for partition_id, first_serial, row_count in partition_stats:
        rank_offsets[partition_id] = next_rank - first_serial
        next_rank += row_count
    rank = col("_serial") + get(constant(rank_offsets, "array<bigint>"), "_part")
    return sorted_df.withColumn(name, rank).drop(*id_cols)


def paginate(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    offset: int,
    limit: int,
    descending: bool = True,
    name: str = "sort_rank",
) -> DataFrame:
    """Sort by `keys`, skip `offset` rows and return the next `limit` with their 1-based rank."""
    if offset < 0 or limit < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a limit of at least 1"
        )
    order = sort_order(keys, descending)
    end = offset + limit
    if end > MAX_TOP_ROWS:
        return with_rank(df, order, name).filter(col(name).between(offset + 1, end))
    keyed_row = struct(struct(*keys).alias("key"), struct("*").alias("row"))
    sorted_rows = sort_array(collect_list(keyed_row), asc=not descending)
    top_rows = (
        df.orderBy(*order)
        .limit(end)
        .agg(sorted_rows.alias("top"))
        .select(posexplode("top"))
    )
    rank = (col("pos") + 1).cast("bigint").alias(name)
    return top_rows.filter(col("pos") >= offset).select("col.row.*", rank)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int, name: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank.

    For small limits, Spark applies a window group limit in each task before the shuffle. If that
    optimization does not apply, or there are so many tasks that a skewed group would still be
    large, a salted pass reduces the candidates first.
    """
    get_conf = df.sparkSession.conf.get
    has_pushdown = limit <= int(
        get_conf("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not has_pushdown
        or limit * int(get_conf("spark.sql.shuffle.partitions")) > MAX_TOP_CANDIDATES
    ):
        salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
            .withColumn(name, row_number().over(salted_window))
            .filter(col(name) <= limit)
            .drop("_salt")
        )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, row_number().over(group_window)).filter(
        col(name) <= limit
    )


def assign_balanced_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], num_buckets: int
) -> DataFrame:
    """Split each sorted group into contiguous buckets whose sizes differ by at most one.

    Adds the 1-based `bucket`, with larger buckets first, and the 0-based `bucket_pos`.
    """
    ranked = with_rank(df, [*keys, *order], "_rank")
    groups = ranked.groupBy(*keys).agg(
        F.min("_rank").alias("_first"), count("*").alias("_size")
    )
    position = col("_rank") - col("_first")
    base_size = floor_div("_size", num_buckets)
    num_large_buckets = col("_size") % num_buckets
    in_large_bucket = position < num_large_buckets * (base_size + 1)
    bucket_size = when(in_large_bucket, base_size + 1).otherwise(base_size)
    # For small buckets, subtract each large bucket's extra row so positions align to the base size.
    position = when(in_large_bucket, position).otherwise(position - num_large_buckets)
    return join_lookup(ranked, groups, keys, "inner", nulls_match=True).select(
        *df.columns,
        (floor_div(position, bucket_size) + 1).cast("int").alias("bucket"),
        (position % bucket_size).alias("bucket_pos"),
    )
