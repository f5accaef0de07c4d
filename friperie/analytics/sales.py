"""Sell-through rates and time to sale for the search market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    product,
    struct,
    when,
)

from friperie.functions.times import day_of
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.medians import exact_median
from friperie.search.snapshots import SIGHTING_ORDER
from friperie.sources.scratch import checkpoint


def sell_through_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the sell-through rate and median days to sale by brand and parent category."""
    group_keys = ["brand_id", "parent_cat"]
    listings = _listing_lifetimes(snapshots, group_keys)
    days_to_sale = datediff("sold_on", day_of("created_at")).alias("days")
    listings = checkpoint(listings.select(*group_keys, "sold_on", days_to_sale))
    rates = listings.groupBy(*group_keys).agg(
        count("*").alias("listing_count"),
        count("sold_on").alias("sold_count"),
        (count("sold_on") / count("*")).alias("sell_through_rate"),
    )
    medians = exact_median(listings.filter(col("days") >= 0), group_keys, "days")
    medians = medians.select(*group_keys, col("median").alias("median_days_to_sale"))
    return join_lookup(rates, medians, group_keys, nulls_match=True)


def survival_curves(snapshots: DataFrame) -> DataFrame:
    """Estimate the share of listings unsold at each age, by parent category (Kaplan-Meier).

    A listing is in the risk set from its first snapshot until it is marked sold or last observed.
    This avoids bias from listings first observed late (left truncation) or not yet sold (right
    censoring). Returns one row for each age in days with at least one sale.
    """
    created_date = day_of("created_at")
    entry_age = datediff("first_seen_on", created_date)
    exit_age = datediff(coalesce("sold_on", "last_seen_on"), created_date)

    def build_event(age: Column, change: int, sold: Column) -> Column:
        return struct(
            age.alias("age_days"), lit(change).alias("change"), sold.alias("sold")
        )

    entry_event = build_event(entry_age, 1, lit(False))
    exit_event = build_event(exit_age, -1, col("sold_on").isNotNull())
    age_window = Window.partitionBy("parent_cat").orderBy("age_days")
    at_risk_count = F.sum("change").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unsold_share = product(1 - col("sold_count") / col("watched_count")).over(
        age_window
    )
    return (
        _listing_lifetimes(snapshots, ["parent_cat"])
        .filter((entry_age >= 0) & (exit_age > entry_age))
        .select("parent_cat", inline(array(entry_event, exit_event)))
        .groupBy("parent_cat", "age_days")
        .agg(F.sum("change").alias("change"), count_if("sold").alias("sold_count"))
        .select(
            "parent_cat", "age_days", at_risk_count.alias("watched_count"), "sold_count"
        )
        .filter(col("sold_count") > 0)
        .withColumn("unsold_share", unsold_share)
    )


def _listing_lifetimes(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Return each listing's latest `columns`, creation time, and first/last seen and sale dates."""
    return keep_latest(
        snapshots.filter(col("id").isNotNull()),
        ["id"],
        SIGHTING_ORDER,
        [*columns, "created_at"],
        first_seen_on=F.min("snapshot_date"),
        last_seen_on=F.max("snapshot_date"),
        sold_on=F.min(when(col("sold"), col("snapshot_date"))),
    )
