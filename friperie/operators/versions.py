"""Compare successive versions of a dataset, such as snapshots of a brand's listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, max_by, struct, when

from friperie.operators.joins import join_lookup


def compare_versions(
    df: DataFrame,
    version_pairs: DataFrame,
    version_col: str,
    key: str,
    order: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return the `old` and `new` state of every key for each pair of versions.

    Each row of `version_pairs` has `version_col`, the `previous` version and any grouping columns.
    A state is a struct of a `listed` flag and the `columns` of the key's last row by `order`. Keys
    absent from both versions produce no row.

    Each row is joined to the pairs in which its version is the current or the previous one, so a
    single aggregation computes both states and duplicate keys cause no self-join fan-out.
    """
    group_cols = [
        name for name in version_pairs.columns if name not in (version_col, "previous")
    ]
    pairs_by_version = (
        version_pairs.filter(col("previous").isNotNull())
        .withColumnRenamed(version_col, "current")
        .withColumn(version_col, explode(array("previous", "current")))
    )

    def aggregate_state(side: str) -> Column:
        sort_key = when(col(version_col) == col(side), order)
        latest_values = (max_by(name, sort_key).alias(name) for name in columns)
        return struct((count(sort_key) > 0).alias("listed"), *latest_values)

    return (
        join_lookup(df, pairs_by_version, [*group_cols, version_col], "inner")
        .groupBy(*group_cols, "previous", "current", key)
        .agg(
            aggregate_state("previous").alias("old"),
            aggregate_state("current").alias("new"),
        )
        .withColumnRenamed("current", version_col)
    )
