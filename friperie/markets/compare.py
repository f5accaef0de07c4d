"""Union listings, normalize conditions and match titles across markets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from friperie.catalog import listings as catalog
from friperie.conditions.detail_pages import with_conditions
from friperie.conditions.scale import CONDITIONS, normalize_condition
from friperie.functions.numbers import is_valid_price, to_euros
from friperie.functions.text import words
from friperie.operators.medians import exact_median
from friperie.operators.reshape import union_by_name
from friperie.operators.similarity import find_similar
from friperie.search import snapshots as search
from friperie.shops.articles import current_articles, extract_articles

MARKETS = ("catalog", "search", "shop")
MIN_TITLE_SIMILARITY = 0.75

_COMBINED_COLUMNS = (
    "market",
    "brand_id",
    "listing_id",
    "title",
    "price",
    "currency",
    "size",
    "state",
    "likes",
    "sold",
)


def union_markets(*dfs: DataFrame) -> DataFrame:
    """Union one DataFrame per market by name, adding `market`. Inputs follow `MARKETS` order."""
    market_dfs = zip(MARKETS, dfs, strict=True)
    return union_by_name(
        *(df.withColumn("market", lit(market)) for market, df in market_dfs)
    )


def combine_listings(
    catalog_listings: DataFrame,
    snapshots: DataFrame,
    shop_pages: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Union all rows from every market into a common schema, filling missing columns with null."""
    eur_currency = {"currency": lit("EUR")}
    catalog_df = catalog_listings.withColumnsRenamed(
        {
            "id": "listing_id",
            "price_amount": "price",
            "price_currency": "currency",
            "size_title": "size",
            "status": "state",
            "favourite_count": "likes",
        }
    )
    search_df = snapshots.withColumns(eur_currency | {"price": to_euros("price_cents")})
    search_df = search_df.withColumnsRenamed(
        {"id": "listing_id", "name": "title", "size_label": "size"}
    )
    shop_renames = {
        "article_id": "listing_id",
        "article_title": "title",
        "price_eur": "price",
    }
    shop_df = extract_articles(shop_pages, brands, [*shop_renames, "size", "state"])
    shop_df = shop_df.withColumns(eur_currency).withColumnsRenamed(shop_renames)
    return union_markets(catalog_df, search_df, shop_df).select(*_COMBINED_COLUMNS)


def offers_with_condition(
    catalog_listings: DataFrame,
    snapshots: DataFrame,
    detail_pages: DataFrame,
    shop_pages: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Return current offers from all markets with a valid euro `price` and a known `condition`."""
    catalog_df = catalog.priced_listings(
        catalog_listings, ["brand_id", "status"]
    ).select(
        "brand_id",
        normalize_condition("status").alias("condition"),
        col("price_amount").alias("price"),
    )
    search_listings = search.current_listings(
        snapshots, ["brand_id", "link", "price_cents"]
    )
    search_df = with_conditions(search_listings, detail_pages).select(
        "brand_id", "condition", to_euros("price_cents").alias("price")
    )
    shop_df = current_articles(shop_pages, brands, ["state", "price_eur"]).select(
        "brand_id", lower("state").alias("condition"), col("price_eur").alias("price")
    )
    offers = union_markets(catalog_df, search_df, shop_df)
    return offers.filter(col("condition").isin(*CONDITIONS) & is_valid_price("price"))


def medians_by_market(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Group by `keys` and pivot `price` statistics into `{market}_count` and `{market}_median`."""
    aggregations = []
    for market in MARKETS:
        is_market = col("market") == market
        count = F.sum(when(is_market, col("value_count")).otherwise(0))
        median = F.max(when(is_market, col("median")))
        aggregations += [
            count.alias(f"{market}_count"),
            median.alias(f"{market}_median"),
        ]
    return (
        exact_median(offers, [*keys, "market"], "price")
        .groupBy(*keys)
        .agg(*aggregations)
    )


def match_titles(
    snapshots: DataFrame,
    catalog_listings: DataFrame,
    threshold: float = MIN_TITLE_SIMILARITY,
) -> DataFrame:
    """Match search listings to catalogue listings by title similarity, blocking on brand."""

    def tokenize_listings(listings: DataFrame, text_col: str) -> DataFrame:
        return listings.select(
            "id", col("brand_id").alias("block"), words(text_col).alias("words")
        )

    search_df = tokenize_listings(
        search.current_listings(snapshots, ["brand_id", "name"]), "name"
    )
    catalog_df = tokenize_listings(
        catalog.current_listings(catalog_listings, ["brand_id", "title"]), "title"
    )
    matches = find_similar(search_df, catalog_df, threshold).select(
        "id", "block", "partner_id", "similarity"
    )
    return matches.toDF("search_id", "brand_id", "catalog_id", "similarity")
