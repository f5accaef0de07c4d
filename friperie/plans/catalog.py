"""Plan catalogue page requests for full crawls of the flat taxonomy and for targeted runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from friperie.catalog.browse import SORT_ORDERS, build_catalog_query
from friperie.catalog.items import FEED, MAX_PAGES, PAGE_SIZE
from friperie.catalog.taxonomy import categories, expand_arguments
from friperie.functions.numbers import ceil_div
from friperie.operators.joins import join_lookup, cross_join_dimension

TARGET_KEY = ("run_id", "brand_id", "cats_arg")


def plan_targeted_runs(
    runs: DataFrame,
    taxonomy: DataFrame,
    state: DataFrame,
    max_pages: int = MAX_PAGES,
    order: str | None = None,
) -> DataFrame:
    """Plan the page requests for `runs`, which must have the `TARGET_KEY` columns and `started_at`.

    Each row has the page's `query_string` and `stop_at_id`, the feed's last-seen listing. A missing
    or empty `order` defaults to 'relevance'.
    """
    order = order or "relevance"
    if order not in SORT_ORDERS or max_pages < 1:
        raise ValueError(
            f"a plan needs at least one page, and an order out of {list(SORT_ORDERS)}"
        )
    feeds = join_lookup(
        runs, expand_arguments(runs, taxonomy), ["run_id", "cats_arg"], "inner"
    )
    feeds = join_lookup(
        feeds, state.select(*FEED, col("last_seen_item_id").alias("stop_at_id")), FEED
    )
    query = build_catalog_query(col("started_at"), page_no=col("page_no"), order=order)
    return feeds.withColumn(
        "page_no", explode(sequence(lit(1), lit(max_pages)))
    ).select(
        *TARGET_KEY,
        "pos",
        "page_no",
        "category_id",
        query.alias("query_string"),
        "stop_at_id",
    )


def plan_full_crawl(
    brands: DataFrame,
    taxonomy: DataFrame,
    listings: DataFrame,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Plan enough pages to cover each feed's known listings, between one and `max_pages`."""
    listing_counts = listings.groupBy(*FEED).agg(
        count_distinct("id").alias("known_items")
    )
    crawl_categories = categories(taxonomy).select("category_id", "ord")
    feeds = cross_join_dimension(brands.select("brand_id"), crawl_categories)
    page_count = greatest(ceil_div("known_items", PAGE_SIZE), lit(1))
    page_numbers = sequence(lit(1), least(page_count, lit(max_pages)).cast("int"))
    item_offset = ((col("page_no") - 1) * PAGE_SIZE).alias("item_offset")
    return (
        feeds.join(listing_counts, list(FEED), "left")
        .fillna({"known_items": 0})
        .withColumn("page_no", explode(page_numbers))
        .select(*FEED, "page_no", "ord", "known_items", item_offset)
    )
