"""Facets over item fields, computed directly from raw search pages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    transform,
    try_variant_get,
    when,
)

from friperie.functions.payloads import parse_payload
from friperie.search.browse import PRICE_RANGE_STARTS


@dataclass(frozen=True)
class ItemFacet:
    """A facet that extracts the value at an item's dotted `path` as a string.

    If `each` is set, the path is an array and that field is extracted from every element. If
    `filled`, the value is whether the path holds a non-empty object. If `lasting`, the last
    non-null value is carried forward, which suits fields that only some requests include.
    """

    path: str
    each: str | None = None
    filled: bool = False
    lasting: bool = False

    def values(self, item: Column) -> Column:
        """Return the distinct non-null facet values of an item parsed as a variant."""
        if self.each:
            elements = _get_item_field(item, self.path, "array<variant>")
            facet_values = transform(
                elements, lambda element: _get_item_field(element, self.each)
            )
        elif self.filled:
            size = F.size(_get_item_field(item, self.path, "map<string,variant>"))
            facet_values = array((size > 0).eqNullSafe(True).cast("string"))
        else:
            facet_values = array(_get_item_field(item, self.path))
        return array_distinct(array_compact(facet_values))


ITEM_FACETS = {
    "condition": ItemFacet("condition.label", lasting=True),
    "sellerBadge": ItemFacet("seller.badge"),
    "stock": ItemFacet("stock"),
    "editorPicks": ItemFacet("editorPicks"),
    "color": ItemFacet("colors.all", each="name"),
    "discount": ItemFacet("discount", filled=True),
}


def item_facets(
    pages: DataFrame,
    facets: Mapping[str, ItemFacet] = ITEM_FACETS,
    price_range_starts: Sequence[int] = PRICE_RANGE_STARTS,
) -> DataFrame:
    """Compute listing counts and price statistics by brand, `field` and `value`.

    Uses the latest fetch of each listing. In addition to `facets`, the output has the fields
    'priceRange' (the highest range start at or below the price) and 'total'. Scans the pages once.
    """
    parsed_items = parse_payload("payload", "struct<items:array<variant>>")["items"]
    items = pages.select(
        "brand_id",
        "fetched_at",
        "page_id",
        posexplode(parsed_items).alias("pos", "item"),
    )
    item = col("item")
    sort_key = struct("fetched_at", "page_id", "pos").alias("order")
    facet_aliases = {name: f"facet_{i}" for i, name in enumerate(facets)}
    items = items.select(
        _get_item_field(item, "id", "bigint").alias("id"),
        struct(
            "brand_id", _get_item_field(item, "price.cents", "bigint").alias("cents")
        ).alias("offer"),
        sort_key,
        *(
            facet.values(item).alias(facet_aliases[name])
            for name, facet in facets.items()
        ),
    )

    def get_latest_value(column: str, ignore_empty: bool = False) -> Column:
        is_eligible = F.size(column) > 0 if ignore_empty else lit(True)
        return max_by(column, when(is_eligible, col("order"))).alias(column)

    listings = items.filter(col("id").isNotNull()).groupBy("id")
    facet_aggs = (
        get_latest_value(facet_aliases[name], facet.lasting)
        for name, facet in facets.items()
    )
    listings = listings.agg(get_latest_value("offer"), *facet_aggs)
    price_cents = col("offer.cents")

    range_start = array_max(
        F.filter(lit(list(price_range_starts)), lambda start: start <= price_cents)
    )
    fields = {name: col(column) for name, column in facet_aliases.items()}
    fields |= {"priceRange": array(range_start.cast("string")), "total": lit(["all"])}
    values_by_field = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return (
        listings.select("offer", explode(values_by_field).alias("field", "values"))
        .withColumn("value", explode(array_compact("values")))
        .groupBy("offer.brand_id", "field", "value")
        .agg(
            count("*").alias("listing_count"),
            F.min(price_cents).alias("min_cents"),
            F.max(price_cents).alias("max_cents"),
            avg(price_cents).alias("avg_cents"),
        )
    )


def _get_item_field(item: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(item, f"$.{path}", data_type)
