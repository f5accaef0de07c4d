"""Parse catalogue responses into typed listing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)

from friperie.functions.numbers import to_number
from friperie.functions.payloads import page_verdict, parse_payload, build_struct_type
from friperie.operators.reshape import evaluate_once

PAGE_SIZE = 96
MAX_PAGES = 10
FEED = ("brand_id", "category_id")
SCAN = ("run_id", *FEED)

# Type marker for a JSON number or decimal string, parsed as a double.
NUMBER = "number"

# Maps each of the 34 listing columns to its JSON path within an item and its data type.
ITEM_FIELDS = {
    "id": ("id", "bigint"),
    "title": ("title", "string"),
    "price_amount": ("price.amount", NUMBER),
    "price_currency": ("price.currency_code", "string"),
    "is_visible": ("is_visible", "boolean"),
    "brand_title": ("brand_title", "string"),
    "path": ("path", "string"),
    "url": ("url", "string"),
    "promoted": ("promoted", "boolean"),
    "favourite_count": ("favourite_count", NUMBER),
    "is_favourite": ("is_favourite", "boolean"),
    "service_fee_amount": ("service_fee.amount", NUMBER),
    "service_fee_currency": ("service_fee.currency_code", "string"),
    "total_item_price_amount": ("total_item_price.amount", NUMBER),
    "total_item_price_currency": ("total_item_price.currency_code", "string"),
    "view_count": ("view_count", NUMBER),
    "size_title": ("size_title", "string"),
    "content_source": ("content_source", "string"),
    "status": ("status", "string"),
    "user_id": ("user.id", "bigint"),
    "user_login": ("user.login", "string"),
    "user_profile_url": ("user.profile_url", "string"),
    "user_business": ("user.business", "boolean"),
    "photo_id": ("photo.id", "bigint"),
    "photo_width": ("photo.width", NUMBER),
    "photo_height": ("photo.height", NUMBER),
    "photo_url": ("photo.url", "string"),
    "photo_dominant_color": ("photo.dominant_color", "string"),
    "photo_is_main": ("photo.is_main", "boolean"),
    "item_box_first_line": ("item_box.first_line", "string"),
    "item_box_second_line": ("item_box.second_line", "string"),
    "item_box_accessibility_label": ("item_box.accessibility_label", "string"),
    "item_box_item_id": ("item_box.item_id", "bigint"),
    "search_score": ("search_tracking_params.score", NUMBER),
}
ITEM_COLUMNS = tuple(ITEM_FIELDS)
NUMBER_COLUMNS = tuple(
    name for name, (_, dtype) in ITEM_FIELDS.items() if dtype == NUMBER
)


def parse_items(columns: Sequence[str] = ITEM_COLUMNS) -> Column:
    """Parse the items in `payload`, reading only the fields needed for `columns`.

    Returns null if the payload has no items array.
    """
    fields = (ITEM_FIELDS[name] for name in columns)
    item_schema = build_struct_type(
        {path: "string" if dtype == NUMBER else dtype for path, dtype in fields}
    )
    return parse_payload("payload", f"struct<items:array<{item_schema}>>")["items"]


def listing_columns(columns: Sequence[str] = ITEM_COLUMNS) -> list[Column]:
    """Return expressions that flatten a parsed `item` struct into typed columns."""

    def extract_field(path: str, dtype: str) -> Column:
        return to_number(f"item.{path}") if dtype == NUMBER else col(f"item.{path}")

    return [extract_field(*ITEM_FIELDS[name]).alias(name) for name in columns]


def cast_to_item_types(saved_listings: DataFrame) -> DataFrame:
    """Cast the `NUMBER_COLUMNS` of saved listings to double to match the parsed item schema."""
    numeric_cols = (name for name in NUMBER_COLUMNS if name in saved_listings.columns)
    return saved_listings.withColumns(
        {name: col(name).cast("double") for name in numeric_cols}
    )


def flatten_items(
    pages: DataFrame, page_cols: Sequence[str], columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Explode readable pages to one row per item, with `page_cols`, 0-based `pos` and `columns`."""
    items = pages.select(
        *page_cols, posexplode(parse_items(columns)).alias("pos", "item")
    )
    return items.select(*page_cols, "pos", *listing_columns(columns))


def with_items(pages: DataFrame, columns: Sequence[str] = ITEM_COLUMNS) -> DataFrame:
    """Add each page's parsed `items` and its payload parse status (`verdict`)."""
    pages = evaluate_once(pages, "items", parse_items(columns))
    return pages.withColumn("verdict", page_verdict("payload", array_size("items")))


def audit_numbers(pages: DataFrame) -> DataFrame:
    """Count missing, converted and rejected values for each brand and numeric field."""
    paths = [ITEM_FIELDS[name][0] for name in NUMBER_COLUMNS]
    items = pages.select("brand_id", explode(parse_items(NUMBER_COLUMNS)).alias("item"))
    typed_items = items.select("brand_id", "item", *listing_columns(NUMBER_COLUMNS))
    field_stats = [
        struct(
            lit(path).alias("field"),
            (count("*") - count(f"item.{path}")).alias("missing_count"),
            count(name).alias("converted_count"),
            (count(f"item.{path}") - count(name)).alias("rejected_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name, path in zip(NUMBER_COLUMNS, paths)
    ]
    brand_stats = typed_items.groupBy("brand_id").agg(
        array(*field_stats).alias("audits")
    )
    return brand_stats.select("brand_id", inline("audits"))
