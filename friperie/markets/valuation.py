"""Estimate shop article prices from comparable private-seller listings on the catalogue market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, posexplode, when

from friperie.catalog.items import FEED
from friperie.catalog.listings import priced_listings
from friperie.catalog.taxonomy import label_categories
from friperie.conditions.scale import CONDITIONS, normalize_condition
from friperie.functions.numbers import is_valid_price
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_first
from friperie.operators.medians import exact_median
from friperie.shops.articles import current_articles

MIN_COMPARABLES = 5
# Columns used to match listings to an article, ordered from most to least specific.
COMPARISON_BASES = {
    "brand_category_condition": ("brand_id", "category", "condition"),
    "brand_category": ("brand_id", "category"),
    "category_condition": ("category", "condition"),
    "category": ("category",),
}

_MATCH_COLUMNS = ("brand_id", "category", "condition")
_GROUP_KEY = ("basis_rank", *(f"same_{column}" for column in _MATCH_COLUMNS))


def estimate_article_prices(
    shop_pages: DataFrame,
    brands: DataFrame,
    sightings: DataFrame,
    taxonomy: DataFrame,
    min_comparables: int = MIN_COMPARABLES,
) -> DataFrame:
    """Return the median price of comparable catalogue listings for each priced shop article.

    Uses the most specific `basis` with at least `min_comparables` listings. Articles without one
    are kept with null estimates. Categories are matched by lowercase name. A `price_ratio` above 1
    means the shop price exceeds the market price.
    """
    listings = label_categories(priced_listings(sightings, [*FEED, "status"]), taxonomy)
    listings = listings.withColumns(
        {"category": lower("category_name"), "condition": normalize_condition("status")}
    )
    is_comparable = col("condition").isin(*CONDITIONS) | ~_basis_uses("condition")
    comparables = _explode_by_basis(listings.filter(col("category_name") != "")).filter(
        is_comparable
    )
    medians = exact_median(comparables, _GROUP_KEY, "price_amount")
    medians = medians.filter(col("value_count") >= min_comparables)

    articles = current_articles(
        shop_pages, brands, ["sub_category", "state", "price_eur"]
    )
    articles = articles.filter(is_valid_price("price_eur")).withColumns(
        {"category": lower("sub_category"), "condition": lower("state")}
    )
    candidates = join_lookup(
        _explode_by_basis(articles), medians, _GROUP_KEY, nulls_match=True
    )
    is_unmatched = col("median").isNull()
    return keep_first(candidates, ["article_id"], [is_unmatched, "basis_rank"]).select(
        "article_id",
        *_MATCH_COLUMNS,
        "price_eur",
        when(~is_unmatched, col("basis")).alias("basis"),
        col("value_count").alias("comparable_count"),
        col("median").alias("market_price_eur"),
        (col("price_eur") / col("median")).alias("price_ratio"),
    )


def _explode_by_basis(df: DataFrame) -> DataFrame:
    """Explode each row into one row per comparison basis and add that basis's join keys."""
    exploded = df.select(
        "*", posexplode(lit(list(COMPARISON_BASES))).alias("basis_rank", "basis")
    )
    join_keys = {
        f"same_{column}": when(_basis_uses(column), col(column))
        for column in _MATCH_COLUMNS
    }
    return exploded.withColumns(join_keys)


def _basis_uses(column: str) -> Column:
    ranks = [
        rank
        for rank, columns in enumerate(COMPARISON_BASES.values())
        if column in columns
    ]
    return col("basis_rank").isin(ranks)
