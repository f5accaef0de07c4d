"""The condition scale that all three markets are mapped to."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from friperie.functions.expressions import ColumnOrName
from friperie.functions.numbers import mean_euros
from friperie.functions.text import classify

# The four conditions, ordered from best to worst.
CONDITIONS = ("état neuf", "excellent état", "très bon état", "bon état")
UNMAPPED = "unmapped"

# (keywords, normalized condition) pairs; the first matching rule applies.
CONDITION_RULES = (
    (["quette"], "état neuf"),
    (["jamais"], "excellent état"),
    (["très"], "très bon état"),
    (["bon", "correct"], "bon état"),
)


def normalize_condition(condition_text: ColumnOrName) -> Column:
    """Map condition text to the shared scale, or 'unmapped' if no rule matches; preserve nulls."""
    return classify(condition_text, CONDITION_RULES, UNMAPPED)


def mean_by_condition(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute mean prices by key and `condition`, returning all four conditions even if empty.

    `metrics` maps each name to a row's total in cents and the number of prices in that total. The
    result has `{name}_mean` in euros and `{name}_count`. Rows whose condition is not on the scale
    are excluded from the aggregates.
    """

    def aggregate(rank: int, condition: str) -> Column:
        matches_condition = col("condition") == condition
        sums = [
            F.sum(when(matches_condition, value).otherwise(0)).alias(f"{name}_{suffix}")
            for name, values in metrics.items()
            for suffix, value in zip(("sum", "count"), values)
        ]
        condition_cols = [
            lit(condition).alias("condition"),
            lit(rank).alias("condition_rank"),
        ]
        return struct(*condition_cols, *sums)

    aggs = array(
        *(aggregate(rank, label) for rank, label in enumerate(CONDITIONS, start=1))
    )
    totals = df.groupBy(*keys).agg(aggs.alias("cells")).select(*keys, inline("cells"))
    metric_cols = []
    for name in metrics:
        count = col(f"{name}_count")
        metric_cols += [
            mean_euros(col(f"{name}_sum"), count).alias(f"{name}_mean"),
            count,
        ]
    return totals.select(*keys, "condition", "condition_rank", *metric_cols)
