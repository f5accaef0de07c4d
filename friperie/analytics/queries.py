"""Single-market report queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from friperie.analytics import prices, sales, supply
from friperie.sources.tables import read_table


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly median asking price and its trend for each catalogue category.

    Weeks start on Monday, and each listing counts once per week at its latest price in euros.
    `week_ratio` is the ratio to the previous calendar week, and `four_week_price` is the moving
    average of the medians over the last four calendar weeks.
    """
    return prices.weekly_trend(read_table(spark, data_dir, "catalog_listings"))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue listings priced below half the median for their brand and category.

    These are bargains, typos or counterfeits. The median is exact and requires at least five
    current listings priced in euros.
    """
    return prices.find_underpriced_listings(
        read_table(spark, data_dir, "catalog_listings")
    )


def adjusted_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted prices by brand, category and week.

    Log prices are fitted by least squares with additive brand, category and week fixed effects.
    `fitted_price` therefore controls for the weekly listing mix, while `observed_price` is the
    unadjusted geometric mean.
    """
    return prices.fit_price_effects(read_table(spark, data_dir, "catalog_listings"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles by catalogue category and status, as a pricing guide.

    Reports the 10th, 50th and 90th percentiles of current prices in euros. Each is an actual asking
    price with a rank error of at most 0.1% of the group size.
    """
    return prices.estimate_price_quantiles(
        read_table(spark, data_dir, "catalog_listings")
    )


def taxonomy_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search listings, sellers and prices with subtotals at each hierarchy level.

    `depth` ranges from 0 (the grand total) to 4 and distinguishes subtotals from null values in the
    data. Each row's seller count is an exact distinct count.
    """
    return prices.hierarchy_rollup(read_table(spark, data_dir, "search_snapshots"))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller concentration in each brand's catalogue listings.

    Returns one row per brand, based on current listings with a known seller: the top seller and
    their share, the Herfindahl index (sum of squared shares), and the share of listings from
    business sellers.
    """
    return supply.seller_shares(read_table(spark, data_dir, "catalog_listings"))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct catalogue listings and sellers by category and month.

    `level` identifies the aggregation level: category and month, category, month or total. Row
    counts are exact; distinct counts are HyperLogLog estimates with about 1% error.
    """
    return supply.estimate_market_size(read_table(spark, data_dir, "catalog_listings"))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title words in each catalogue category.

    Words are counted once per title. Every word that makes up at least 2% of a category's
    `word_total` is returned, with its count estimated by a frequent-items sketch.
    """
    return supply.frequent_title_words(read_table(spark, data_dir, "catalog_listings"))


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue listings that are relistings of the same item.

    Sellers relist items to rank higher, which inflates supply. Listings are linked transitively by
    a shared photo, or by the same seller, brand and title. Returns one row per listing, with its
    group's lowest id and size.
    """
    return supply.group_relistings(read_table(spark, data_dir, "catalog_listings"))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sell-through rate and time to sale of search listings by brand and parent category.

    The sale date is the date of the first snapshot that marks the listing as sold. Days to sale are
    measured from listing creation, and their median is exact.
    """
    return sales.sell_through_rates(read_table(spark, data_dir, "search_snapshots"))


def time_to_sale_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of search listings still unsold at each age, by parent category.

    Unlike a median over sold listings, this Kaplan-Meier curve includes unsold listings for as long
    as they were observed. Returns one row for each age in days with at least one sale.
    """
    return sales.survival_curves(read_table(spark, data_dir, "search_snapshots"))


def repricing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week price changes of matched catalogue listings, by category.

    There is one row per category and week that shares listings with the previous week: the matched
    listing count, the number of price reductions, the mean price ratio and the chained index.
    """
    return prices.chained_price_index(read_table(spark, data_dir, "catalog_listings"))
