"""Search, sort and paginate stored catalogue listings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, desc, explode, when

from friperie.catalog.items import FEED, MAX_PAGES, PAGE_SIZE
from friperie.catalog.listings import LISTING_KEY, SIGHTING_ORDER, current_listings
from friperie.catalog.taxonomy import label_categories
from friperie.functions.numbers import ceil_div, nan_to_null
from friperie.functions.times import to_epoch
from friperie.functions.urls import query_string
from friperie.operators.filters import ValueLists, matches_filters
from friperie.operators.latest import keep_latest
from friperie.operators.ranking import paginate, top_per_group

# Sort column and direction for each order (1 descending, -1 ascending). Nulls always sort last.
SORT_ORDERS = {
    "relevance": ("search_score", 1),
    "newest_first": ("id", 1),
    "price_high_to_low": ("price_amount", 1),
    "price_low_to_high": ("price_amount", -1),
}


@dataclass(frozen=True)
class SavedSearch:
    """A free-text title query, plus allowed values for any listing column or `category_name`."""

    text: str = ""
    values: ValueLists = field(default_factory=dict)


def run_searches(
    sightings: DataFrame,
    taxonomy: DataFrame,
    searches: Mapping[str, SavedSearch],
    columns: Sequence[str],
) -> DataFrame:
    """Return the current listings matching each named search, evaluated in a single pass."""
    filter_cols = (name for search in searches.values() for name in search.values)
    required_cols = {"category_id", "title", *columns, *filter_cols} - {
        "id",
        "category_name",
    }
    listings = label_categories(
        current_listings(sightings, sorted(required_cols)), taxonomy
    )
    matches = [
        when(matches_filters(search.values, search.text), name)
        for name, search in searches.items()
    ]
    matched_names = array_compact(array(*matches).cast("array<string>"))
    return listings.select(explode(matched_names).alias("search_name"), "id", *columns)


def listing_page(
    sightings: DataFrame,
    columns: Sequence[str],
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    order: str = "relevance",
) -> DataFrame:
    """Return page `page_no` (1-based) of the current listings, breaking ties by descending id."""
    if order not in SORT_ORDERS:
        raise ValueError(
            f"unknown order {order!r}; choose from {', '.join(SORT_ORDERS)}"
        )
    sort_col, direction = SORT_ORDERS[order]
    listings = current_listings(sightings, sorted({sort_col, *columns} - {"id"}))
    sort_keys = [nan_to_null(sort_col) * direction, "id"]
    page = paginate(listings, sort_keys, (page_no - 1) * page_size, page_size)
    return page.select("sort_rank", "id", *columns)


def newest_listings(
    sightings: DataFrame, columns: Sequence[str], max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the first pages of each feed, newest first, with 1-based `feed_rank` and `page_no`."""
    with_id = sightings.filter(col("id").isNotNull())
    listings = keep_latest(with_id, LISTING_KEY, SIGHTING_ORDER, columns)
    ranked = top_per_group(
        listings, FEED, [desc("id")], max_pages * PAGE_SIZE, "feed_rank"
    )
    page_no = ceil_div("feed_rank", PAGE_SIZE).cast("int").alias("page_no")
    return ranked.select(*LISTING_KEY, "feed_rank", page_no, *columns)


def build_catalog_query(
    time: Column,
    text: Column | str = "",
    page_no: Column | int = 1,
    order: str = "relevance",
    **extra_params: str,
) -> Column:
    """Build the query string that requests one catalogue page for a row's brand and category."""
    # Request parameters are listed in the order the catalogue expects.
    return query_string(
        {
            "page": page_no,
            "per_page": PAGE_SIZE,
            "time": to_epoch(time),
            "search_text": text,
            "catalog_ids": col("category_id"),
            "order": order,
            "catalog_from": 0,
            "size_ids": "",
            "brand_ids": col("brand_id"),
            "status_ids": "",
            "color_ids": "",
            "material_ids": "",
            **extra_params,
        }
    )
