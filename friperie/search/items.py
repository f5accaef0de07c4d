"""Flattening and schema drift detection for search items, which have no fixed schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from friperie.functions.flatten import LIST_SEPARATOR, flat_items
from friperie.functions.payloads import (
    json_type,
    parse_payload,
    build_struct_type,
    variant_kind,
)
from friperie.functions.times import day_of
from friperie.operators.joins import join_lookup
from friperie.operators.open_schema import to_long_format
from friperie.sources.scratch import checkpoint

# Standard fields stored as typed columns in saved files: column name -> (JSON path, data type).
LISTING_FIELDS = {
    "id": ("id", "bigint"),
    "name": ("name", "string"),
    "description": ("description", "string"),
    "link": ("link", "string"),
    "price_cents": ("price.cents", "bigint"),
    "sold": ("sold", "boolean"),
    "likes": ("likes", "bigint"),
    "seller_id": ("seller.id", "bigint"),
    "country": ("country", "string"),
    "size_label": ("size.label", "string"),
    "model_name": ("model.name", "string"),
    "condition_label": ("condition.label", "string"),
    "direct_shipping": ("directShipping", "boolean"),
}
LISTING_TYPE = build_struct_type(
    dict(LISTING_FIELDS.values())
    | {"colors.all": "array<struct<name:string>>", "pictures": "array<variant>"}
    | {"createdAt": "string"}
)


def flatten_long(pages: DataFrame) -> DataFrame:
    """Flatten items to long format, with one row per item, path and value."""
    return to_long_format(pages, ["page_id"], "payload")


def flatten_fields(pages: DataFrame) -> DataFrame:
    """Return one row per item, flattened into the JSON string `fields`. Skips non-object items."""
    items = pages.select(
        "page_id", posexplode(flat_items("payload")).alias("pos", "fields")
    )
    return items.filter(col("fields").isNotNull())


def listing_columns() -> list[Column]:
    """Return the standard fields of an `item` struct of `LISTING_TYPE` as flat columns."""
    pictures = F.filter(
        "item.pictures", lambda picture: variant_kind(picture) == "STRING"
    )
    joined_pictures = array_join(pictures.cast("array<string>"), LIST_SEPARATOR)
    return [
        *(
            col(f"item.{path}").alias(name)
            for name, (path, _) in LISTING_FIELDS.items()
        ),
        get("item.colors.all", 0)["name"].alias("color"),
        when(array_size(pictures) > 0, joined_pictures).alias("pictures"),
        col("item.createdAt").try_cast("timestamp_ntz").alias("created_at"),
    ]


def schema_drift(pages: DataFrame) -> DataFrame:
    """Report the daily frequency and first-seen date of each top-level field and JSON type."""
    items = parse_payload("payload", "struct<items:array<map<string,variant>>>")[
        "items"
    ]
    items_df = pages.select(
        day_of("fetched_at").alias("fetch_date"), explode(items).alias("item")
    )
    fields_df = items_df.filter(col("item").isNotNull()).select(
        "fetch_date",
        posexplode_outer(_deduplicate_keys("item")).alias("pos", "field", "value"),
    )
    typed_df = fields_df.withColumn("kind", variant_kind("value"))
    # Count each item once, at its first field, so the same pass also yields the daily totals.
    field_counts = typed_df.groupBy(
        "fetch_date", "field", json_type("kind").alias("json_type")
    ).agg(
        count("*").alias("item_count"),
        count_if(coalesce("pos", lit(0)) == 0).alias("items_begun"),
    )
    field_counts = checkpoint(field_counts)
    daily_totals = field_counts.groupBy("fetch_date").agg(
        F.sum("items_begun").alias("day_total")
    )
    return join_lookup(
        field_counts.filter(col("field").isNotNull()), daily_totals, ["fetch_date"]
    ).select(
        "fetch_date",
        "field",
        "json_type",
        "item_count",
        (col("item_count") / col("day_total")).alias("share"),
        F.min("fetch_date")
        .over(Window.partitionBy("field", "json_type"))
        .alias("first_date"),
    )


def _deduplicate_keys(map_col: str) -> Column:
    """Deduplicate the keys of a parsed JSON object, keeping the last value for each."""
    keys = array_distinct(map_keys(map_col))
    reversed_entries = reverse(map_entries(map_col))
    last_entries = transform(
        keys,
        lambda key: reversed_entries[array_position(reversed_entries["key"], key) - 1],
    )
    has_duplicates = size(keys) < size(map_col)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(col(map_col))
