"""Summary reports on catalogue collection runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    min_by,
    when,
)

from friperie.catalog.items import FEED, MAX_PAGES, PAGE_SIZE, SCAN, parse_items
from friperie.functions.numbers import floor_div
from friperie.operators.joins import cross_join_dimension
from friperie.operators.paging import latest_fetches, mark_read_pages


def summarize_runs(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count categories, pages and items per run and brand, using each page's latest fetch."""
    run_key = ["run_id", "brand_id"]
    item_ids = parse_items(["id"])["id"].alias("ids")
    latest = latest_fetches(pages.select(*SCAN, "page_no", "page_id", item_ids), SCAN)
    item_count = coalesce(array_size("ids"), lit(0))
    scan_counts = latest.groupBy(*SCAN).agg(
        count_if(item_count > 0).alias("pages"), F.sum(item_count).alias("items")
    )
    totals = scan_counts.groupBy(*run_key).agg(
        count("*").alias("categories_processed"),
        count_if(col("pages") > 0).alias("categories_with_items"),
        taxonomy.agg(count("*")).scalar().alias("total_categories"),
        F.sum("pages").alias("pages_collected"),
        F.sum("items").alias("items_collected"),
    )
    items = latest.select(*run_key, explode_outer("ids").alias("id"))
    return totals.join(
        items.groupBy(*run_key).agg(count_distinct("id").alias("distinct_items")),
        run_key,
    )


def scan_outcomes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Report how many consecutive pages of each scan can be read from page 1 and why it stops.

    `outcome` is 'page_limit' or the status of the next page: 'exhausted' if it is empty,
    'unreadable', or 'not_fetched'. `items_stranded` counts fetched but unread items after it.
    """
    item_count = array_size(parse_items(["id"])).alias("item_count")
    latest = latest_fetches(pages.select(*SCAN, "page_no", "page_id", item_count), SCAN)
    is_read = col("is_read")
    item_count = col("item_count")
    flagged_pages = mark_read_pages(
        latest, SCAN, item_count > 0, lit(False), 1, max_pages
    )

    pages_read = count_if(is_read)
    unread_page_no = when(~is_read, col("page_no"))
    outcome = (
        when(pages_read == max_pages, "page_limit")
        .when(~F.min(unread_page_no).eqNullSafe(pages_read + 1), "not_fetched")
        .when(min_by(item_count, unread_page_no) == 0, "exhausted")
        .otherwise("unreadable")
    )
    return flagged_pages.groupBy(*SCAN).agg(
        outcome.alias("outcome"),
        pages_read.alias("pages_read"),
        coalesce(F.sum(when(is_read, item_count)), lit(0)).alias("items_read"),
        coalesce(F.sum(when(~is_read, item_count)), lit(0)).alias("items_stranded"),
    )


def category_outcomes(listings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count each brand's items for every taxonomy row, including categories with no items."""
    counts = listings.groupBy(*FEED).agg(count("*").alias("item_count"))
    brand_categories = cross_join_dimension(
        listings.select("brand_id").distinct(), taxonomy
    )
    return (
        brand_categories.join(counts, list(FEED), "left")
        .fillna({"item_count": 0})
        .select(
            *brand_categories.columns,
            "item_count",
            floor_div("item_count", PAGE_SIZE).alias("estimated_pages"),
            (col("item_count") > 0).alias("success"),
        )
    )
