"""Saved search snapshots. Each file is keyed by `brand_id`, `file_kind` and `snapshot_date`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, unix_date, when

from friperie.functions.text import or_empty
from friperie.functions.urls import absolute_link, brand_slug
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_first, keep_latest
from friperie.operators.versions import compare_versions
from friperie.search.taxonomy import LEVELS
from friperie.sources.scratch import run_concurrently, materialize
from friperie.sources.stored import KeyedTable

SEARCH_HOST = "https://www.search-market.example"
FILE_KEY = ("brand_id", "file_kind", "snapshot_date")
SIGHTING_ORDER = ("snapshot_date", "row_id")


def current_listings(
    snapshots: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row for each listing id, with the given `columns` (default: all)."""
    return keep_latest(
        snapshots.filter(col("id").isNotNull()), ["id"], SIGHTING_ORDER, columns
    )


def mark_current(snapshots: DataFrame) -> DataFrame:
    """Add an `is_current` flag that is true for the rows selected by `current_listings`."""
    current = current_listings(snapshots, ["row_id"]).toDF("id", "_current")
    is_current = col("row_id").eqNullSafe(col("_current"))
    return (
        join_lookup(snapshots, current, ["id"])
        .withColumn("is_current", is_current)
        .drop("_current")
    )


def listing_url(host: str = SEARCH_HOST) -> Column:
    """Build the absolute URL of a listing's detail page."""
    return absolute_link(host, "link")


def file_precedence() -> list[Column]:
    """Return sort keys that rank a brand's files: in-progress runs first, then newest first."""
    return [
        col("file_kind") != "progress",
        -unix_date("snapshot_date"),
        col("file_kind"),
    ]


def latest_file_rows(snapshots: DataFrame) -> DataFrame:
    """Return all rows from each brand's latest file."""
    latest_files = keep_first(
        snapshots.select(*FILE_KEY).distinct(), ["brand_id"], file_precedence()
    )
    return join_lookup(
        snapshots, materialize(latest_files, "latest-files"), FILE_KEY, "left_semi"
    )


def category_combinations(snapshots: DataFrame, taxonomies: DataFrame) -> DataFrame:
    """Return each brand's distinct category paths, flagged `known` if found in any taxonomy."""
    paths = snapshots.groupBy("brand_id", *LEVELS).agg(
        count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
    known_paths = taxonomies.select(*LEVELS, lit(True).alias("known")).distinct()
    return join_lookup(paths, known_paths, LEVELS, nulls_match=True).fillna(
        {"known": False}
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find listings added, removed, sold or repriced between a brand's consecutive dated files."""
    dated_rows = snapshots.filter((col("file_kind") == "dated") & col("id").isNotNull())
    previous_date = lag("snapshot_date").over(
        Window.partitionBy("brand_id").orderBy("snapshot_date")
    )
    date_pairs = (
        dated_rows.select("brand_id", "snapshot_date")
        .distinct()
        .withColumn("previous", previous_date)
    )
    tracked_columns = ["sold", "price_cents"]
    compared = compare_versions(
        dated_rows, date_pairs, "snapshot_date", "id", col("row_id"), tracked_columns
    )
    change_type = (
        when(~col("old.listed"), "added")
        .when(~col("new.listed"), "removed")
        .when(col("new.sold") & ~col("old.sold").eqNullSafe(True), "sold")
        .when(col("old.price_cents") != col("new.price_cents"), "repriced")
    )
    return compared.filter(change_type.isNotNull()).select(
        "brand_id",
        "snapshot_date",
        "id",
        col("previous").alias("previous_date"),
        change_type.alias("change"),
        col("old.price_cents").alias("old_cents"),
        col("new.price_cents").alias("new_cents"),
    )


class SnapshotStore:
    """Storage for published snapshots, keyed by brand slug and date, plus a quarantine table."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.snapshots = KeyedTable(
            spark,
            f"{output}/snapshots",
            ["brand_slug", "snapshot_date"],
            partition_by=["snapshot_date"],
            cluster_by=["brand_slug"],
        )
        self.quarantine = KeyedTable(spark, f"{output}/quarantine", FILE_KEY)

    def publish(self, df: DataFrame, brands: DataFrame) -> None:
        """Upsert the snapshots in `df`, replacing each in full; quarantine rows with no brand slug."""
        slugs = brands.select(
            "brand_id", brand_slug("catalog_link").alias("brand_slug")
        )
        df, has_slug = (
            join_lookup(df, slugs, ["brand_id"]),
            or_empty("brand_slug") != "",
        )
        run_concurrently(
            self.spark,
            lambda: self.snapshots.upsert(df.filter(has_slug)),
            lambda: self.quarantine.upsert(df.filter(~has_slug).drop("brand_slug")),
        )

    def load(self, slug: str, snapshot_date: date) -> DataFrame:
        """Load one snapshot, scanning only the partition for that date."""
        predicate = (col("brand_slug") == slug) & (
            col("snapshot_date") == snapshot_date
        )
        return self.snapshots.read().filter(predicate)
