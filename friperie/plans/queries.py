"""Queries that build crawl plans from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from friperie.operators.ranking import assign_balanced_buckets
from friperie.plans.catalog import TARGET_KEY, plan_targeted_runs, plan_full_crawl
from friperie.plans.search import (
    plan_detail_pages,
    plan_pages,
    plan_splits,
    with_request_bodies,
)
from friperie.search import requests
from friperie.search.resume import remaining_categories
from friperie.search.snapshots import FILE_KEY, current_listings, listing_url
from friperie.search.taxonomy import LEVELS, choose_taxonomy
from friperie.sources.tables import read_table, read_tables

DETAIL_PAGE_FETCHERS = 3


def catalog_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the pages of the next full catalogue crawl, for every brand and category.

    Each feed gets enough pages to cover its known listings, between one and ten. Returns one row
    per page, with its offset and the category's position in the crawl order.
    """
    tables = read_tables(
        spark, data_dir, "brands", "catalog_taxonomy", "catalog_listings"
    )
    return plan_full_crawl(*tables)


def catalog_targeted_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan ten pages, sorted newest first, for each category requested by a targeted run.

    Returns one row per run, category argument entry and page, regardless of which pages have
    landed. Each has the query string and the feed's last-seen listing, where incremental runs stop.
    """
    pages, taxonomy, state = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy", "feed_state"
    )
    runs = pages.groupBy(*TARGET_KEY).agg(F.min("fetched_at").alias("started_at"))
    return plan_targeted_runs(runs, taxonomy, state, order="newest_first")


def search_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the pages of each search request from the item count on its first page.

    A category request gets up to 19 pages. A whole-brand request gets up to 15, or only the first
    page if it would need more. Returns one row per page, with its offset.
    """
    return plan_pages(read_table(spark, data_dir, "search_pages"))


def search_pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned search pages that still need to be fetched after a restart.

    A page is 'absent' if it never landed and 'failed' if its latest fetch is unusable. Until page 0
    is fetched successfully, it is the only page planned.
    """
    pages = read_table(spark, data_dir, "search_pages")
    return requests.pending_pages(requests.inspect_pages(pages))


def search_remaining_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy rows that follow each brand's last collected search category.

    The resume point is the last category started in the brand's latest file. If it is not in the
    taxonomy, `resume_ord` is null and all rows are returned.
    """
    snapshots, taxonomies = read_tables(
        spark, data_dir, "search_snapshots", "search_taxonomy"
    )
    return remaining_categories(snapshots, choose_taxonomy(taxonomies))


def category_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each brand into requests that fit the whole-brand limit and the single-page limit.

    The market truncates large result sets. For each `max_items`, a taxonomy node is split only if
    its listing count exceeds that limit, so every listing belongs to exactly one request. Requests
    flagged `too_large` exceed the limit but have no level left to split by.
    """
    snapshots = read_table(spark, data_dir, "search_snapshots")
    limits = [requests.MAX_BRAND_PAGES * requests.PAGE_SIZE, requests.PAGE_SIZE]
    return plan_splits(current_listings(snapshots, ["brand_id", *LEVELS]), limits)


def link_work_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each snapshot file's links, in order, into one bucket per detail page fetcher.

    A file's three buckets are contiguous and differ in size by at most one link, with larger
    buckets first. Returns one row per snapshot row that has a link.
    """
    linked = read_table(spark, data_dir, "search_snapshots").filter(
        col("link").isNotNull()
    )
    links = linked.select("row_id", *FILE_KEY, listing_url().alias("url"))
    return assign_balanced_buckets(links, FILE_KEY, ["row_id"], DETAIL_PAGE_FETCHERS)


def search_retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request body for every search page that is still absent or failed.

    A collector can send the bodies unchanged: each has the page's offset, the item fields and
    facets to return, the sort order, and filters for the brand and the taxonomy levels set in
    the request.
    """
    pending = search_pending_pages(spark, data_dir).select(
        *requests.REQUEST_KEY, "page_no"
    )
    return with_request_bodies(pending, read_table(spark, data_dir, "brands"))


def detail_page_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of unsold search listings whose detail page is still missing.

    A listing's condition is only available from that page. Returns one row per URL, with its
    last-seen date and the number of failed `attempts` to help prioritize fetches.
    """
    return plan_detail_pages(
        *read_tables(spark, data_dir, "search_snapshots", "detail_pages")
    )
