"""Run search requests against the listing snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from friperie.functions.expressions import sort_order
from friperie.functions.numbers import floor_div
from friperie.operators.facets import STATISTICS, numeric_stats, value_counts
from friperie.operators.filters import ValueLists, matches_filters
from friperie.operators.ranking import paginate, with_rank
from friperie.operators.reshape import union_by_name
from friperie.search.requests import PAGE_SIZE
from friperie.search.snapshots import current_listings
from friperie.search.taxonomy import LEVELS
from friperie.sources.scratch import checkpoint

FACET_FIELDS = (
    *LEVELS,
    "country",
    "color",
    "size_label",
    "model_name",
    "sold",
    "direct_shipping",
)
PRICE_RANGE_STARTS = (0, 5_000, 10_000, 20_000, 50_000, 100_000)

# Maps each sort order to (column, descending). Nulls always sort last.
SORT_ORDERS = {
    "recency": ("created_at", True),
    "popularity": ("likes", True),
    "price_high_to_low": ("price_cents", True),
    "price_low_to_high": ("price_cents", False),
}


@dataclass(frozen=True)
class SearchRequest:
    """Search parameters: filters, free text, facets, sort order, 0-based page and output fields."""

    filters: ValueLists = field(default_factory=dict)
    text: str = ""
    facets: Sequence[str] = FACET_FIELDS
    order: str = "recency"
    page_no: int = 0
    page_size: int = PAGE_SIZE
    fields: Sequence[str] = ("name", "price_cents")


@dataclass(frozen=True)
class SearchResult:
    """One page of `items`, plus `facets` and price `stats` (with total count) over all matches."""

    items: DataFrame
    facets: DataFrame
    stats: DataFrame

    def as_sections(self) -> DataFrame:
        """Combine the result into one table: `section`, `field`, `label`, `amount`, item fields."""

        def to_row(
            section: str, name: Column | str, label: Column | str, amount: str
        ) -> Column:
            return struct(
                lit(section).alias("section"),
                lit(name).alias("field"),
                lit(label).cast("string").alias("label"),
                col(amount).cast("double").alias("amount"),
            )

        def unpivot(
            df: DataFrame, *structs: Column, keep_cols: Sequence[str] = ()
        ) -> DataFrame:
            return df.select(inline(array(*structs)), *keep_cols)

        item_cols = self.items.drop("sort_rank", "id").columns
        stat_rows = [to_row("stat", "price_cents", name, name) for name in STATISTICS]
        return union_by_name(
            unpivot(
                self.items,
                to_row("item", "id", col("id"), "sort_rank"),
                keep_cols=item_cols,
            ),
            unpivot(
                self.facets,
                to_row("facet", col("field"), col("value"), "listing_count"),
            ),
            unpivot(
                self.stats, *stat_rows, to_row("total", "id", "count", "listing_count")
            ),
        )


def search(snapshots: DataFrame, request: SearchRequest) -> SearchResult:
    """Run a request against the current listings, filtering once for items, facets and stats."""
    keys = _sort_keys(request.order)
    item_cols = [name for name in request.fields if name != "id"]
    columns = sorted(
        {"price_cents", SORT_ORDERS[request.order][0], *request.facets, *item_cols}
        - {"id"}
    )
    listings = current_listings(
        snapshots, sorted({"name", *columns, *request.filters} - {"id"})
    )
    matches = listings.filter(matches_filters(request.filters, request.text, "name"))
    matches = checkpoint(matches.select("id", *columns))
    page = paginate(
        matches, keys, request.page_no * request.page_size, request.page_size
    )
    return SearchResult(
        items=page.select("sort_rank", "id", *item_cols),
        facets=value_counts(matches, request.facets),
        stats=numeric_stats(matches, "price_cents"),
    )


def sort_into_pages(
    listings: DataFrame, order: str = "recency", page_size: int = PAGE_SIZE
) -> DataFrame:
    """Sort all listings and add a 1-based `sort_rank` and a 0-based `page_no`."""
    ranked = with_rank(
        listings, sort_order(_sort_keys(order), descending=True), "sort_rank"
    )
    return ranked.withColumn("page_no", floor_div(col("sort_rank") - 1, page_size))


def _sort_keys(order: str) -> list[Column]:
    """Return the keys for a descending sort, breaking ties by highest id."""
    if order not in SORT_ORDERS:
        raise ValueError(
            f"unknown order {order!r}; choose from {', '.join(SORT_ORDERS)}"
        )
    sort_col, descending = SORT_ORDERS[order]
    return [col(sort_col) if descending else -col(sort_col), col("id")]
