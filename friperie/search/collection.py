"""Search ingestion: transform raw pages into flattened listings for each brand.

A run scans its pages once and shuffles them once, by request. Listings are stored with a metadata
row for each page, which is used to report failed pages and to detect new fetches on restart.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from friperie.functions.flatten import flat_items
from friperie.functions.text import or_empty
from friperie.functions.times import day_of
from friperie.functions.urls import brand_slug
from friperie.operators.joins import join_lookup
from friperie.operators.open_schema import to_wide_format
from friperie.operators.paging import (
    select_scan_pages,
    prune_pages_to_scans,
    find_unprocessed_scans,
)
from friperie.operators.reshape import union_by_name
from friperie.search import requests
from friperie.search.items import LISTING_TYPE, listing_columns
from friperie.search.requests import PAGE_NUMBERS, REQUEST_KEY
from friperie.search.taxonomy import (
    LEVELS,
    choose_taxonomy,
    label_requests,
    join_first_taxonomy_match,
)
from friperie.sources.csv_files import CsvExports, write_csv
from friperie.sources.scratch import run_concurrently, materialize
from friperie.sources.stored import (
    AppendTable,
    KeyedTable,
    explode_with_metadata_row,
    generate_write_label,
    filter_metadata_rows,
    select_with_metadata_row,
)

# Items have their own brand_id field, so the CSV partition column needs a different name.
_REQUESTED_BRAND_COLUMN = "requested_brand"


def collect_brands(pages: DataFrame, output: str) -> DataFrame:
    """Ingest whole-brand requests into a new `output` directory and return their listings.

    Writes `listings` (a table), `csv` (partitioned by brand, one column per field) and
    `failed_pages`. Only the first page is ingested for brands flagged `needs_split`.
    """
    table = AppendTable(pages.sparkSession, f"{output}/listings")
    if table.exists():
        raise FileExistsError(f"{table.path} already exists")
    pages = pages.filter(requests.is_whole_brand())
    size_cols = requests.total_pages().alias(
        "total_pages"
    ), requests.needs_split().alias("needs_split")
    table.append(
        read_requests(pages, pages.select(*REQUEST_KEY).distinct(), *size_cols)
    )
    listings = table.read()
    page_metadata = filter_metadata_rows(table.read(with_notes=True))
    run_concurrently(
        pages.sparkSession,
        lambda: _write_brand_files(listings, f"{output}/csv"),
        lambda: write_csv(
            requests.pending_pages(page_metadata), f"{output}/failed_pages"
        ),
    )
    return listings


def _write_brand_files(listings: DataFrame, path: str) -> None:
    """Write CSVs in collection order, range-partitioned: one file per small brand, many if skewed."""
    sort_cols = [_REQUESTED_BRAND_COLUMN, "page_id", "pos"]
    flat_df = listings.withColumnRenamed("brand_id", _REQUESTED_BRAND_COLUMN).select(
        *sort_cols, "fields"
    )
    num_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = to_wide_format(flat_df, "fields", typed=False).repartitionByRange(
        num_partitions, _REQUESTED_BRAND_COLUMN, "page_id"
    )
    write_csv(
        partitioned_df.sortWithinPartitions(*sort_cols), path, [_REQUESTED_BRAND_COLUMN]
    )


class CategoryCollection:
    """Manages the snapshots, failed pages and exports of taxonomy-driven runs in one directory.

    Stored rows include every column of the saved search files, so they can be resumed, enriched and
    searched directly. Each method operates on either the `dated` snapshots or the per-brand files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.dated = KeyedTable(
            spark,
            f"{output}/dated",
            ["brand_id", "snapshot_date"],
            partition_by=["snapshot_date"],
            cluster_by=["brand_id"],
        )
        self.single = KeyedTable(
            spark,
            f"{output}/single",
            ["brand_id", "file_kind"],
            cluster_by=["brand_id"],
        )
        self.failed_pages = KeyedTable(spark, f"{output}/failed_pages", REQUEST_KEY)
        self.without_slug = KeyedTable(
            spark, f"{output}/without_slug", ["brand_id", "file_kind"]
        )

    def collect_pages(
        self,
        pages: DataFrame,
        taxonomies: DataFrame,
        taxonomy_name: str = "full",
        dated: bool = True,
    ) -> DataFrame:
        """Ingest the category requests in `pages` and return the updated table.

        Rows carry their request's taxonomy ids and the matching names from the selected taxonomy.
        If `dated`, they overwrite the snapshot for their brand and date; otherwise they overwrite
        the brand's single file. All other data is unchanged.
        """
        table = self._table(dated)
        pages = pages.filter(~requests.is_whole_brand())
        requests_df = pages.select(*REQUEST_KEY).distinct()
        taxonomy = choose_taxonomy(taxonomies, taxonomy_name)
        self._report_last_run(table)
        table.upsert(
            _category_rows(pages, requests_df, taxonomy, dated),
            generate_write_label("run"),
        )
        self._report_last_run(table)
        return table.read()

    def restart(
        self,
        pages: DataFrame,
        taxonomies: DataFrame,
        taxonomy_name: str = "full",
        dated: bool = True,
    ) -> DataFrame:
        """Resume from the stored table, reprocessing only the requests that have new fetches.

        `pages` must contain every landed page for those requests. Other requests are unchanged.
        """
        table = self._table(dated)
        pages = pages.filter(~requests.is_whole_brand())
        if not table.exists():
            return self.collect_pages(pages, taxonomies, taxonomy_name, dated)
        self._report_last_run(table)
        existing_df = table.read(with_notes=True)
        taxonomy = choose_taxonomy(taxonomies, taxonomy_name)
        pending_requests = materialize(
            find_unprocessed_scans(
                pages, filter_metadata_rows(existing_df), REQUEST_KEY, PAGE_NUMBERS
            ),
            "requests",
        )
        if not pending_requests.isEmpty():
            updates_df = materialize(
                _category_rows(
                    prune_pages_to_scans(pages, pending_requests, REQUEST_KEY),
                    pending_requests,
                    taxonomy,
                    dated,
                ),
                "rows",
            )
            stale_df = join_lookup(
                existing_df,
                pending_requests,
                REQUEST_KEY,
                "left_semi",
                nulls_match=True,
            )
            affected_keys = materialize(
                union_by_name(updates_df, stale_df).select(*table.keys).distinct(),
                "files",
            )
            unchanged_df = join_lookup(
                existing_df,
                pending_requests,
                REQUEST_KEY,
                "left_anti",
                nulls_match=True,
            )
            unchanged_df = join_lookup(
                unchanged_df, affected_keys, table.keys, "left_semi", nulls_match=True
            )
            table.upsert(
                union_by_name(updates_df, unchanged_df),
                generate_write_label("run"),
                cleared=affected_keys,
            )
            self._report_last_run(table)
        return table.read()

    def load(self, brand_id: int, snapshot_date: date | None = None) -> DataFrame:
        """Load a brand's snapshot for a date, or its single file, with one column per item field."""
        listings = (
            self.dated.read().filter(col("snapshot_date") == snapshot_date)
            if snapshot_date
            else self.single.read()
        )
        listings = listings.filter(col("brand_id") == brand_id)
        return to_wide_format(
            listings.select("page_id", "pos", *LEVELS, "parent_category", "fields"),
            "fields",
        )

    def export(
        self,
        brands: DataFrame,
        dated: bool = True,
        which: Column | None = None,
        always: Sequence[str] = (),
    ) -> CsvExports:
        """Export stored files as CSV with one column per field, optionally filtered by `which`.

        Exports are keyed by brand slug and, if `dated`, snapshot date. Each overwrites only the
        previous export for its key. Fields in `always` get a column even if no item has them. Rows
        of brands without a slug are skipped and counted in `without_slug`.
        """
        listings, keys = self._table(dated).read(), [
            "brand_slug",
            *["snapshot_date"] * dated,
        ]
        listings = listings if which is None else listings.filter(which)
        slugs = brands.select(
            "brand_id", brand_slug("catalog_link").alias("brand_slug")
        )
        listings, has_slug = (
            join_lookup(listings, slugs, ["brand_id"]),
            or_empty("brand_slug") != "",
        )
        label_cols = [
            "parent_category",
            col("sub_category_label").alias("sub_category"),
        ]
        flat_df = listings.filter(has_slug).select(
            *keys, "page_id", "pos", *label_cols, "fields"
        )
        flat_df = to_wide_format(flat_df, "fields", typed=False, always=always)
        exports = CsvExports(self.spark, f"{self._table(dated).path}_csv", keys, keys)
        missing_slug_counts = (
            listings.filter(~has_slug)
            .groupBy(*self.without_slug.keys, "snapshot_date")
            .count()
        )
        run_concurrently(
            self.spark,
            lambda: exports.export(
                flat_df, ["page_id", "pos"], flat_df.drop(*keys).columns
            ),
            lambda: self.without_slug.upsert(missing_slug_counts, cleared=listings),
        )
        return exports

    def _table(self, dated: bool) -> KeyedTable:
        return self.dated if dated else self.single

    def _report_last_run(self, table: KeyedTable) -> None:
        """Overwrite the failed-page records for the latest run's requests. No-op if already done."""
        run_labels = [
            write.label for write in table.writes() if write.label.startswith("run")
        ]
        if run_labels:
            page_metadata = filter_metadata_rows(
                table.read_write(run_labels[-1], with_notes=True)
            )
            self.failed_pages.upsert(
                requests.pending_pages(page_metadata),
                run_labels[-1],
                cleared=page_metadata,
            )


def read_requests(
    pages: DataFrame, requests_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return the items on the valid, planned pages of `requests_df`, plus a metadata row per page.

    Each item has its request's columns, any `extra_cols` derived from those and `announced`, the
    standard listing columns, and all of its fields in `fields`. That column is a flat JSON string,
    so upstream schema drift does not change the stored schema; `to_wide_format` expands it into
    columns. `row_id` increases with page and position, and exceeds the row ids of saved files. An
    invalid page does not prevent later pages from being read.
    """
    fetches = select_scan_pages(
        pages, requests_df, REQUEST_KEY, PAGE_NUMBERS, "fetched_at", "payload"
    )
    is_valid = col("ids").isNotNull()
    request_window = Window.partitionBy("scan")
    has_result_count = is_valid & col("announced").isNotNull()
    parsed_pages = requests.parse_pages(fetches, LISTING_TYPE).withColumns(
        {
            "announced": F.max(when(has_result_count, col("announced"))).over(
                request_window
            ),
            "snapshot_date": F.max(when(has_result_count, day_of("fetched_at"))).over(
                request_window
            ),
        }
    )
    is_planned = col("announced").isNotNull() & (
        col("page_no") < requests.planned_page_count()
    )
    parsed_pages = parsed_pages.withColumn(
        "flat", flat_items(when(is_planned & is_valid, col("payload")))
    )
    metadata_cols = [
        *requests_df.columns,
        "page_no",
        "page_id",
        "attempts",
        "ids",
        "announced",
    ]
    page_id = col("page_id").cast("decimal(20,0)")
    id_offset = lit(Decimal(2**64))
    row_id = (id_offset + page_id) * 10**9 + col("pos")
    return select_with_metadata_row(
        explode_with_metadata_row(
            parsed_pages, when(is_planned, col("body.items")), metadata_cols
        ),
        row_id.cast("decimal(30,0)").alias("row_id"),
        *(
            "page_id",
            "pos",
            *requests_df.columns,
            "page_no",
            "snapshot_date",
            *extra_cols,
        ),
        *listing_columns(),
        get("flat", "pos").alias("fields"),
    )


def _category_rows(
    pages: DataFrame, requests_df: DataFrame, taxonomy: DataFrame, dated: bool
) -> DataFrame:
    requests_df = join_first_taxonomy_match(
        label_requests(requests_df, taxonomy), taxonomy
    )
    # A request with no result count on its first page maps to no file, so it overwrites none.
    file_kind = when(col("announced").isNotNull(), "dated" if dated else "full")
    return read_requests(pages, requests_df, file_kind.alias("file_kind"))
