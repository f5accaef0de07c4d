"""Plan the next search market requests: pages, request bodies, splits and detail pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
)

from friperie.functions.ids import normalize_id
from friperie.operators.joins import join_lookup
from friperie.search import requests
from friperie.search.snapshots import current_listings, listing_url
from friperie.search.taxonomy import LEVELS
from friperie.sources.scratch import checkpoint

# Maps each search market filter name to its source column.
REQUEST_FILTERS = {
    "brand.id": "brand_id",
    "catalogLinksWithoutLanguage": "catalog_link",
    "universe.id": "universe_id",
    "categoryLvl0.id": "parent_cat_id",
    "categoryLvl1.id": "category_key",
    "categoryLvl2.id": "sub_category_id",
}
# Item fields needed to populate the snapshot columns and the item facets.
REQUEST_FIELDS = (
    """colors condition country createdAt description directShipping discount
    editorPicks likes link model name pictures price seller size sold stock""".split()
)


def plan_pages(pages: DataFrame) -> DataFrame:
    """Plan the pages and offsets of every request whose page 0 reports an item count."""
    first_pages = requests.inspect_pages(pages.filter(col("page_no") == 0))
    page_numbers = sequence(lit(0), requests.planned_page_count() - 1)
    return (
        first_pages.filter(col("announced").isNotNull())
        .withColumn("page_no", explode(page_numbers))
        .select(
            col("page_id").alias("first_page_id"),
            "page_no",
            "run_id",
            "brand_id",
            col("announced").alias("item_count"),
            requests.total_pages().alias("total_pages"),
            (col("page_no") * requests.PAGE_SIZE).alias("item_offset"),
        )
    )


def with_request_bodies(
    planned_pages: DataFrame,
    brands: DataFrame,
    fields: Sequence[str] = REQUEST_FIELDS,
    facets: Sequence[str] = (),
) -> DataFrame:
    """Add the JSON request `body` for each planned page, built from its request and `page_no`.

    The body requests the item `fields` and the `facets`. The brand facet is always included because
    its count determines how many pages the request has.

    Null taxonomy levels are omitted from the filters. Whole-brand requests are sorted by relevance
    and category requests by recency.
    """

    def build_filter(name: str, source: str) -> Column:
        return when(col(source).isNotNull(), array(col(source).cast("string"))).alias(
            name
        )

    page_size = lit(requests.PAGE_SIZE)
    pagination = struct(
        (col("page_no") * page_size).alias("offset"), page_size.alias("limit")
    )
    filters = struct(
        *(build_filter(name, source) for name, source in REQUEST_FILTERS.items())
    )
    order = when(requests.is_whole_brand(), "relevance").otherwise("recency")
    facet_fields = lit(list(dict.fromkeys(["brand", *facets])))
    body = struct(
        pagination.alias("pagination"),
        lit(list(fields)).alias("fields"),
        struct(facet_fields.alias("fields")).alias("facets"),
        order.alias("sortBy"),
        filters.alias("filters"),
    )
    return (
        join_lookup(
            planned_pages, brands.select("brand_id", "catalog_link"), ["brand_id"]
        )
        .withColumn("category_key", normalize_id("category_id"))
        .select(
            *planned_pages.columns,
            to_json(body, {"ignoreNullFields": "true"}).alias("body"),
        )
    )


def plan_detail_pages(snapshots: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return the URLs of unsold listings with no detail page yet, and their failed `attempts`."""
    listings = current_listings(snapshots, ["link", "sold", "snapshot_date"])
    unsold = listings.filter(col("link").isNotNull() & ~col("sold").eqNullSafe(True))
    candidate_urls = unsold.groupBy(listing_url().alias("url")).agg(
        F.count("*").alias("listing_count"),
        F.max("snapshot_date").alias("last_seen_date"),
    )
    fetch_stats = detail_pages.groupBy("url").agg(
        count_distinct("fetched_at").alias("attempts"), F.count("html").alias("pages")
    )
    progress = candidate_urls.join(fetch_stats, "url", "left").fillna(
        {"attempts": 0, "pages": 0}
    )
    return progress.filter(col("pages") == 0).drop("pages")


def plan_splits(listings: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each limit, plan the coarsest requests covering at most `max_items` of a brand's listings.

    A request flagged `too_large` cannot be split further. Counts never increase with depth, so a
    node is needed exactly when its parent exceeds the limit, and levels need no iteration.
    """
    path = array(*LEVELS)
    leaves = listings.groupBy("brand_id", *LEVELS).count()
    prefixes = array(*(F.slice(path, 1, depth) for depth in range(len(LEVELS) + 1)))
    nodes = leaves.select(
        "brand_id", "count", posexplode(prefixes).alias("depth", "path")
    )
    nodes = nodes.groupBy("brand_id", "depth", "path").agg(
        F.sum("count").alias("listing_count")
    )
    nodes = checkpoint(nodes)

    depth = col("depth")
    count = col("listing_count")
    limit = col("max_items")
    parents = nodes.filter(count > min(limits)).select(
        "brand_id", col("path").alias("parent"), count.alias("parent_count")
    )
    children = nodes.withColumn(
        "parent", when(depth > 0, F.slice("path", 1, depth - 1))
    )
    return (
        join_lookup(children, parents, ["brand_id", "parent"])
        .withColumn("max_items", explode(lit(list(limits))))
        .filter((depth == 0) | (col("parent_count") > limit))
        .filter((count <= limit) | (depth == len(LEVELS)))
        .select(
            "max_items",
            "brand_id",
            "depth",
            *(get("path", index).alias(level) for index, level in enumerate(LEVELS)),
            "listing_count",
            (count > limit).alias("too_large"),
        )
    )
