"""Upsert landed catalogue pages into a table of current listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from friperie.catalog.collection import parse_and_validate_pages
from friperie.catalog.items import FEED, cast_to_item_types, listing_columns
from friperie.catalog.listings import LISTING_KEY
from friperie.catalog.taxonomy import label_categories
from friperie.operators.latest import keep_latest
from friperie.operators.reshape import union_by_name
from friperie.sources.scratch import run_concurrently, materialize
from friperie.sources.stored import KeyedTable


def validate_items(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Flatten and label pages in one pass, setting a rejection `reason` on invalid rows.

    A page that is unreadable or has an unknown category produces one row with its full `payload`
    and a null `pos`. An item without an id keeps its fields and gets the reason 'no_id'.
    """
    parsed_pages = parse_and_validate_pages(label_categories(pages, taxonomy))
    valid_page_items = when(col("reason").isNull(), col("items"))
    page_cols = [
        "page_id",
        *FEED,
        "category_name",
        "page_no",
        "fetched_at",
        "reason",
        "payload",
    ]
    items = parsed_pages.select(
        *page_cols, posexplode_outer(valid_page_items).alias("pos", "item")
    )
    items = items.filter(col("reason").isNotNull() | col("pos").isNotNull())
    reason = coalesce("reason", when(col("id").isNull(), "no_id"))
    return items.select(*page_cols, "pos", *listing_columns()).withColumn(
        "reason", reason
    )


def accepted_items(validated_items: DataFrame) -> DataFrame:
    """Return the valid listings from the output of `validate_items`."""
    return validated_items.filter(col("reason").isNull()).drop("reason", "payload")


def rejected_items(validated_items: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the output of `validate_items`."""
    return validated_items.filter(col("reason").isNotNull())


class ListingIngest:
    """Maintains one current row per brand, category and listing, plus a quarantine table.

    Precedence depends only on row values, never on merge order: page items take priority over
    saved rows, then the latest sighting is kept. Merges are therefore idempotent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.listings = KeyedTable(
            spark, f"{output}/listings", LISTING_KEY, part_by="brand_id"
        )
        self.quarantine = KeyedTable(
            spark, f"{output}/quarantine", ["origin", "source_id"]
        )

    def merge(
        self,
        pages: DataFrame,
        taxonomy: DataFrame,
        saved_listings: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `pages` and any `saved_listings` from earlier runs; return the stored listings."""
        items = materialize(validate_items(pages, taxonomy), "items").withColumn(
            "origin", lit("new")
        )
        rows = items.withColumnsRenamed(
            {"page_id": "source_id", "fetched_at": "seen_at"}
        )
        if saved_listings is not None:
            rows = union_by_name(
                rows, _validate_saved_listings(saved_listings, taxonomy)
            )
        run_concurrently(
            self.spark,
            lambda: self.listings.merge(accepted_items(rows), _deduplicate_listings),
            lambda: self.quarantine.upsert(rejected_items(rows)),
        )
        return self.listings.read()


def _validate_saved_listings(
    saved_listings: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    metadata_cols = {
        "origin": lit("saved"),
        "pos": lit(0),
        "reason": when(col("id").isNull(), "no_id"),
    }
    labelled = (
        label_categories(cast_to_item_types(saved_listings), taxonomy)
        .drop("known")
        .withColumns(metadata_cols)
    )
    return labelled.withColumnsRenamed(
        {"row_id": "source_id", "collected_at": "seen_at"}
    )


def _deduplicate_listings(rows: DataFrame) -> DataFrame:
    return keep_latest(
        rows, LISTING_KEY, [col("origin") == "new", "seen_at", "source_id", "pos"]
    )
