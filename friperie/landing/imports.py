"""Import the raw files written by collectors as this library's input tables.

Row IDs are generated during an import and are unique only within it, so write each result
once, as a new table.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from friperie.catalog.items import FEED
from friperie.functions import file_names
from friperie.functions.payloads import parse_payload
from friperie.functions.times import day_of, hour_number, to_epoch
from friperie.functions.urls import brand_slug
from friperie.landing.archive import read_payload_files
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.ranking import with_rank
from friperie.operators.sequences import with_previous
from friperie.sources.csv_files import read_csv
from friperie.sources.files import glob_escape
from friperie.sources.loose_files import read_files
from friperie.sources.scratch import materialize
from friperie.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Alternative column names in search files, where nested item fields are flattened by path.
_SEARCH_ALIASES = {
    "category": ("parent_category",),
    "color": ("colors_all_name", "colors_all_0_name"),
    "direct_shipping": ("directShipping",),
    "created_at": ("createdAt",),
}


def import_catalog_pages(
    spark: SparkSession, folder: str, targeted: bool = True
) -> DataFrame:
    """Import `catalog_pages` from raw responses stored as {brand}/{category}/{time}_p{page}.json.

    The files carry no run ID. Each first page of a feed is assumed to start a new scan, and its
    fetch time in epoch seconds is used as `run_id`. If `targeted` is false, the pages are treated
    as part of a full taxonomy crawl.
    """
    responses = read_payload_files(spark, folder)
    epoch_seconds = to_epoch("fetched_at")
    order_by = ["fetched_at", "page_no", "file_path"]
    fetches = responses.drop("payload").withColumn(
        "begun", when(col("page_no") == 1, epoch_seconds)
    )
    fetches = with_previous(
        fetches, FEED, order_by, hour_number("fetched_at"), "begun", "last_begun"
    )
    page_ids = with_rank(fetches, order_by, "page_id").select(
        "file_path",
        "page_id",
        coalesce("begun", "last_begun", epoch_seconds).alias("run_id"),
    )
    pages = responses.join(materialize(page_ids, "page-numbers"), "file_path")
    category_arg = col("category_id") if targeted else lit(None)
    return _cast_to_schema(pages.withColumn("cats_arg", category_arg), "catalog_pages")


def import_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Import `feed_state` from {brand}_{category}.json; malformed files get a null last-seen ID."""
    parsed_state = parse_payload(
        "text", "struct<last_seen_item_id:bigint,updated_at:string>"
    )
    files = read_files(spark, folder, "*.json").withColumns(
        {"feed": file_names.parse_state_name("source_file"), "saved": parsed_state}
    )
    updated_at = coalesce(col("saved.updated_at").try_cast("timestamp_ntz"), "saved_at")
    state = files.filter(col("feed").isNotNull()).select(
        "feed.*",
        "saved.last_seen_item_id",
        updated_at.alias("updated_at"),
        "source_file",
    )
    return _cast_to_schema(
        keep_latest(state, FEED, ["updated_at", "source_file"]), "feed_state"
    )


def import_catalog_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Import `catalog_listings` from {brand}_{pages}.csv checkpoints, dated by modification time.

    Checkpoints are cumulative, so only the one with the most pages is read for each brand.
    """
    parsed_name = file_names.parse_checkpoint_name("source_file")
    files = read_files(spark, folder, "*.csv").withColumn(
        "brand_id", parsed_name["brand_id"]
    )
    order_by = [parsed_name["pages_collected"], "saved_at", "source_file"]
    largest_checkpoints = keep_latest(
        files.dropna(subset=["brand_id"]), ["brand_id"], order_by, ["source_file"]
    )
    df = _read_raw_rows(spark, _paths(largest_checkpoints), "catalog_listings")
    metadata_cols = {
        "brand_id": parsed_name["brand_id"],
        "collected_at": "saved_at",
        "row_id": "serial",
    }
    return _cast_to_schema(df.withColumns(metadata_cols), "catalog_listings")


def import_search_files(
    spark: SparkSession, folder: str, brands: DataFrame
) -> DataFrame:
    """Import `search_snapshots` from search run CSVs; see `parse_search_path` for file naming.

    If a file name has no date, the file's modification date is used. Files whose slug does not
    match a brand are skipped with a warning.
    """
    parsed_path = file_names.parse_search_path("source_file")
    brand_lookup = brands.groupBy(brand_slug("catalog_link").alias("brand_slug"))
    brand_lookup = brand_lookup.agg(F.min("brand_id").alias("brand_id"))
    files = read_files(spark, folder, "*.csv").select(
        "source_file",
        parsed_path["brand_slug"].alias("brand_slug"),
        parsed_path["file_kind"].alias("file_kind"),
        coalesce(parsed_path["snapshot_date"], day_of("saved_at")).alias(
            "snapshot_date"
        ),
    )
    files = materialize(
        join_lookup(files, brand_lookup, ["brand_slug"]), "search-files"
    )
    if skipped_count := files.filter(col("brand_id").isNull()).count():
        log.warning(
            "skipping %d files in %s that are not named after a brand",
            skipped_count,
            folder,
        )

    aliases = [alias for names in _SEARCH_ALIASES.values() for alias in names]
    paths = _paths(files.dropna(subset=["brand_id"]))
    df = _read_raw_rows(spark, paths, "search_snapshots", *aliases)
    df = df.withColumns(
        {target: coalesce(target, *names) for target, names in _SEARCH_ALIASES.items()}
    )
    df = join_lookup(
        df.drop("brand_id", "file_kind", "snapshot_date"), files, ["source_file"]
    )
    return _cast_to_schema(df.withColumn("row_id", col("serial")), "search_snapshots")


def import_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Import a taxonomy, brand or price list table from CSV files with matching column names.

    Taxonomy row order is stored in `ord`. Search taxonomy rows are assigned to the 'macro'
    taxonomy if their file name contains 'macro', and to the 'full' taxonomy otherwise.
    """
    is_macro = substring_index("source_file", "/", -1).contains("macro")
    derived_cols = {
        "ord": col("serial"),
        "taxonomy": when(is_macro, "macro").otherwise("full"),
    }
    return _cast_to_schema(
        _read_raw_rows(spark, [path], table).withColumns(derived_cols), table
    )


def _paths(files: DataFrame) -> list[str]:
    """Collect glob-escaped file paths to the driver, where Spark lists input files anyway."""
    return [
        glob_escape(path) for (path,) in files.select("source_file").toLocalIterator()
    ]


def _read_raw_rows(
    spark: SparkSession, paths: list[str], table: str, *extra_cols: str
) -> DataFrame:
    """Read a table's columns as strings, plus the source file and a `serial` increasing within it."""
    col_names = [*StructType.fromDDL(SCHEMAS[table]).names, *extra_cols]
    return read_csv(
        spark,
        paths,
        ", ".join(f"{name} string" for name in col_names),
        with_source=True,
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(*map(_cast_field, StructType.fromDDL(SCHEMAS[table])))


def _cast_field(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == LongType():
        # DataFrame exports write integer IDs as floats ('221.0') if the column has missing values.
        value = regexp_replace(value.cast("string"), r"\.0*\z", "")
    return value.cast(field.dataType).alias(field.name)
