"""Price levels and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    grouping_id,
    lit,
    log,
    lower,
    percentile_approx,
    product,
    unix_date,
)

from friperie.catalog.items import FEED
from friperie.catalog.listings import SIGHTING_ORDER, has_euro_price, priced_listings
from friperie.functions.numbers import to_cents, to_euros
from friperie.functions.times import week_start
from friperie.operators.effects import fit_effects
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.medians import exact_median
from friperie.search.snapshots import current_listings
from friperie.search.taxonomy import LEVELS
from friperie.sources.scratch import checkpoint

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def weekly_trend(sightings: DataFrame) -> DataFrame:
    """Compute each category's weekly median price, week-over-week ratio and four-week average."""
    group_keys = ["category_id", "week_start"]
    window = Window.partitionBy("category_id").orderBy(unix_date("week_start"))
    median = col("median")
    return exact_median(_weekly_prices(sightings), group_keys, "price_amount").select(
        *group_keys,
        col("value_count").alias("listing_count"),
        median.alias("median_price"),
        (median / F.max(median).over(window.rangeBetween(-7, -7))).alias("week_ratio"),
        avg(median).over(window.rangeBetween(-21, 0)).alias("four_week_price"),
    )


def chained_price_index(sightings: DataFrame) -> DataFrame:
    """Compute a chained price index from listings observed in two consecutive weeks.

    `week_ratio` is the geometric mean of their week-over-week price ratios, and `price_index` is
    its cumulative product per category. Neither is affected by new or removed listings.
    """
    epoch_day = unix_date("week_start")
    previous_week = (
        Window.partitionBy("category_id", "id").orderBy(epoch_day).rangeBetween(-7, -7)
    )
    price = col("price_amount")
    previous_price = col("earlier_price")
    cumulative_window = Window.partitionBy("category_id").orderBy("week_start")
    return (
        _weekly_prices(sightings)
        .withColumn("earlier_price", F.max(price).over(previous_week))
        .filter(previous_price.isNotNull())
        .groupBy("category_id", "week_start")
        .agg(
            count("*").alias("matched_count"),
            count_if(price < previous_price).alias("reduced_count"),
            exp(avg(log(price) - log(previous_price))).alias("week_ratio"),
        )
        .withColumn("price_index", product("week_ratio").over(cumulative_window))
    )


def _weekly_prices(sightings: DataFrame) -> DataFrame:
    """Return the latest `price_amount` in euros per category, week and listing."""
    priced = sightings.filter(col("id").isNotNull() & has_euro_price())
    priced = priced.withColumn("week_start", week_start("collected_at"))
    dedup_keys = ["category_id", "week_start", "id"]
    return keep_latest(priced, dedup_keys, SIGHTING_ORDER, ["price_amount"])


def find_underpriced_listings(
    sightings: DataFrame, max_ratio: float = 0.5, min_peers: int = 5
) -> DataFrame:
    """Return listings priced below `max_ratio` times the median for their brand and category."""
    output_cols = [*FEED, "title"]
    price_cents = to_cents("price_amount").alias("price_cents")
    listings = checkpoint(
        priced_listings(sightings, output_cols).select("id", *output_cols, price_cents)
    )
    medians = exact_median(listings, FEED, "price_cents").toDF(
        *FEED, "peer_count", "median_cents"
    )
    joined = join_lookup(
        listings, medians.filter(col("peer_count") >= min_peers), FEED, "inner"
    )
    return joined.filter(col("price_cents") < col("median_cents") * max_ratio)


def fit_price_effects(sightings: DataFrame) -> DataFrame:
    """Fit log prices with brand, category and week fixed effects.

    A higher share of expensive brands raises a week's observed mean but not its fixed effect.
    """
    group_keys = [*FEED, "week_start"]
    priced = sightings.filter(has_euro_price()).withColumn(
        "week_start", week_start("collected_at")
    )
    group_means = priced.groupBy(*group_keys).agg(
        count("*").alias("weight"), avg(log("price_amount")).alias("mean")
    )
    return fit_effects(group_means, "brand_id", ["category_id", "week_start"]).select(
        *group_keys,
        col("weight").alias("row_count"),
        exp("mean").alias("observed_price"),
        exp("fitted").alias("fitted_price"),
    )


def estimate_price_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 prices per category and status, using bounded memory."""
    listings = priced_listings(sightings, ["category_id", "status"]).dropna(
        subset=["status"]
    )
    quantiles = percentile_approx("price_amount", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return listings.groupBy("category_id", lower("status").alias("status")).agg(
        count("*").alias("listing_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
    )


def hierarchy_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up listing count, distinct sellers and mean price at each search hierarchy `depth`."""
    listings = current_listings(snapshots, [*LEVELS, "seller_id", "price_cents"])
    depth = lit(len(LEVELS)) - bit_count(grouping_id())
    totals = listings.rollup(*LEVELS).agg(
        depth.alias("depth"),
        count("*").alias("listing_count"),
        count_distinct("seller_id").alias("seller_count"),
        to_euros(avg("price_cents")).alias("avg_price_eur"),
    )
    return totals.select(
        "depth", *LEVELS, "listing_count", "seller_count", "avg_price_eur"
    )
