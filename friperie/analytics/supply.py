"""Catalogue supply metrics: seller concentration, market size, title words and relistings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    trunc,
)

from friperie.catalog.listings import current_listings
from friperie.functions.text import words
from friperie.functions.times import day_of
from friperie.operators.components import connected_components, star_edges
from friperie.operators.joins import join_lookup
from friperie.operators.reshape import union_by_name
from friperie.sources.scratch import checkpoint

# 2 ** 14 registers give distinct counts a relative error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many words keeps overestimation below 0.2% of the total word count.
_MAX_TRACKED_WORDS = 1_536


def seller_shares(sightings: DataFrame) -> DataFrame:
    """Compute seller concentration and the business sellers' share of listings for each brand."""
    listings = current_listings(sightings, ["brand_id", "user_id", "user_business"])
    seller_counts = (
        listings.filter(col("user_id").isNotNull())
        .groupBy("brand_id", "user_id")
        .agg(count("*").alias("listings"), count_if("user_business").alias("business"))
    )
    total = F.sum("listings")
    return seller_counts.groupBy("brand_id").agg(
        total.alias("listing_count"),
        count("*").alias("seller_count"),
        min_by("user_id", struct(-col("listings"), "user_id")).alias("top_user_id"),
        (F.max("listings") / total).alias("top_share"),
        (F.sum(F.pow("listings", 2)) / F.pow(total, 2)).alias("concentration"),
        (F.sum("business") / total).alias("business_share"),
    )


def estimate_market_size(sightings: DataFrame) -> DataFrame:
    """Estimate distinct listings and sellers by category and month, with all subtotals.

    HyperLogLog sketches are built once and merged for the subtotals, which avoids double counting.
    """
    month = trunc(day_of("collected_at"), "month").alias("month_start")
    sketches = sightings.groupBy("category_id", month).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("listings"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sellers"),
    )
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("listings")).alias("listings"),
        hll_sketch_estimate(hll_union_agg("sellers")).alias("sellers"),
    ]
    grouping_sets = {
        "category_month": ["category_id", "month_start"],
        "category": ["category_id"],
        "month": ["month_start"],
        "total": [],
    }
    return union_by_name(
        *(
            sketches.groupBy(*keys)
            .agg(*agg_exprs)
            .select(lit(level).alias("level"), "*")
            for level, keys in grouping_sets.items()
        )
    )


def frequent_title_words(sightings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find words that make up at least `min_share` of a category's title words, using a sketch.

    The sketch never underestimates, so there are no false negatives, but words just below the
    threshold may be included.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("the sketch can tell shares from 0.005 to 1")
    listings = current_listings(sightings, ["category_id", "title"])
    tokens = listings.select(
        "category_id", explode(array_distinct(words("title"))).alias("word")
    )
    top_k = call_function(
        "approx_top_k", "word", lit(int(2 / min_share)), lit(_MAX_TRACKED_WORDS)
    )
    return (
        tokens.groupBy("category_id")
        .agg(top_k.alias("top"), count("*").alias("word_total"))
        .select("category_id", inline("top").alias("word", "title_count"), "word_total")
        .filter(col("title_count") / col("word_total") >= min_share)
    )


def group_relistings(sightings: DataFrame) -> DataFrame:
    """Group listings into connected components linked by photo or by brand, seller and title."""
    current = current_listings(sightings, ["brand_id", "user_id", "title", "photo_id"])
    listings = checkpoint(current.select("id", _relisting_match_keys().alias("traits")))
    match_keys = listings.select("id", explode("traits").alias("trait"))
    components = checkpoint(
        connected_components(star_edges(match_keys, ["trait"], "id"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    listing_groups = join_lookup(
        components, groups, ["component"], "inner"
    ).withColumnRenamed("node", "id")
    return listings.join(listing_groups, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _relisting_match_keys() -> Column:
    """Build the match keys that identify relistings, omitting keys with a null or empty part."""
    title = nullif(array_join(words("title"), " "), lit(""))
    photo_key = concat(lit("photo "), "photo_id")
    title_key = concat("brand_id", lit(" "), "user_id", lit(" "), title)
    return array_compact(array(photo_key, title_key))
