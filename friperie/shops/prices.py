"""Price reports over shop articles and the shops' price list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, when

from friperie.conditions.scale import mean_by_condition
from friperie.functions.numbers import mean_euros, to_cents, to_euros
from friperie.operators.joins import join_lookup, join_with_suffixes
from friperie.operators.reshape import union_by_name

# In cents: the resale price, the original retail price and the offer paid to the previous owner.
PRICE_COLUMNS = ("price_resale", "price_origin", "price_offer")
SUMMARY_KEY = ("run_id", "brand_id", "sub_category")


def price_summary(articles: DataFrame) -> DataFrame:
    """Compute the min, max and mean price and the article count by run, brand and sub-category."""
    return (
        articles.filter(col("sub_category").isNotNull())
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.min("price_eur").alias("min_price_eur"),
            F.max("price_eur").alias("max_price_eur"),
            mean_euros(F.sum(to_cents("price_eur")), F.count("*")).alias(
                "avg_price_eur"
            ),
            F.count("*").alias("product_count"),
        )
    )


def join_prices(
    articles: DataFrame, prices: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Join articles to their price records, in cents. Duplicate keys on either side fan out.

    `state_x` is the article's lowercased state and `state_y` is the price record's grade.
    """
    price_records = prices.withColumnRenamed("id", "article_id")
    normalized_articles = articles.withColumn("state", lower("state"))
    return join_with_suffixes(
        normalized_articles, price_records, ["article_id"], nulls_match
    )


def convert_prices_to_euros(df: DataFrame) -> DataFrame:
    """Convert `PRICE_COLUMNS` from cents to euros."""
    return df.withColumns({name: to_euros(name) for name in PRICE_COLUMNS})


def condition_prices(articles: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean and count of each price column by brand, article type and condition."""
    keys = ["brand_id", "type"]
    graded_articles = articles.filter(col("type") != "").withColumn(
        "condition", lower("state")
    )
    joined = _with_summed_prices(graded_articles, prices, [*keys, "condition"])
    return mean_by_condition(
        joined, keys, {name: _pair_totals(name) for name in PRICE_COLUMNS}
    )


def collection_prices(articles: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean and count of each price column by brand and collection."""
    keys = ["brand_id", "collection"]
    aggregations = []
    for name in PRICE_COLUMNS:
        cents, count = map(F.sum, _pair_totals(name))
        aggregations += [
            mean_euros(cents, count).alias(f"{name}_mean"),
            count.alias(f"{name}_count"),
        ]
    joined = _with_summed_prices(articles.filter(col("collection") != ""), prices, keys)
    return joined.groupBy(*keys).agg(*aggregations)


def _with_summed_prices(
    articles: DataFrame, prices: DataFrame, keys: list[str]
) -> DataFrame:
    """Join article counts to per-article price totals, for use with `_pair_totals`.

    Both sides are pre-aggregated by article to avoid a many-to-many fan-out when an id is
    duplicated on both.
    """
    article_counts = articles.groupBy("article_id", *keys).agg(
        F.count("*").alias("repeats")
    )
    sums = [F.sum(name).alias(f"{name}_sum") for name in PRICE_COLUMNS]
    counts = [F.count(name).alias(f"{name}_count") for name in PRICE_COLUMNS]
    price_totals = prices.groupBy(col("id").alias("article_id")).agg(*sums, *counts)
    return join_lookup(article_counts, price_totals, ["article_id"], "inner")


def _pair_totals(price_column: str) -> tuple[Column, Column]:
    """Return a price column's sum in cents and non-null count, weighted by the article row count."""
    return col(f"{price_column}_sum") * col("repeats"), col(
        f"{price_column}_count"
    ) * col("repeats")


def audit_price_join(articles: DataFrame, prices: DataFrame) -> DataFrame:
    """Report unmatched rows and fan-out in the article-price join for each article id."""
    grouped_prices = prices.groupBy(col("id").alias("article_id"), *PRICE_COLUMNS)
    price_variants = grouped_prices.agg(F.count("*").alias("records"))
    row_counts = (
        union_by_name(
            articles.select("article_id"), price_variants.drop(*PRICE_COLUMNS)
        )
        .filter(col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(
            count_if(col("records").isNull()).alias("article_rows"),
            coalesce(F.sum("records"), lit(0)).alias("price_rows"),
            F.count("records").alias("price_variants"),
        )
    )
    joined_rows = col("article_rows") * col("price_rows")
    outcome = (
        when(col("price_rows") == 0, "no_price")
        .when(col("article_rows") == 0, "no_article")
        .when(col("price_variants") > 1, "conflict")
        .when(joined_rows > 1, "repeated")
        .otherwise("matched")
    )
    return row_counts.select(
        "article_id",
        "article_rows",
        "price_rows",
        joined_rows.alias("joined_rows"),
        "price_variants",
        outcome.alias("outcome"),
    )


def retention(current_articles: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute value retention (resale / original price) and shop margin by brand and type."""
    resale, original, offer = map(col, PRICE_COLUMNS)
    valid_prices = prices.filter((resale > 0) & (original > 0)).distinct()
    articles_with_type = current_articles.filter(col("type") != "")
    joined = join_lookup(
        valid_prices.withColumnRenamed("id", "article_id"),
        articles_with_type,
        ["article_id"],
        "inner",
    )
    return joined.groupBy("brand_id", "type").agg(
        F.count("*").alias("pair_count"),
        (F.sum(resale) / F.sum(original)).alias("retention"),
        (F.sum(resale - offer) / F.sum(when(offer.isNotNull(), resale))).alias(
            "margin"
        ),
    )
