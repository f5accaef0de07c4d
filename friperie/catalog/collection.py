"""Targeted catalogue runs: parse landed pages into labelled listings and update feed state.

A run shuffles its pages once, by scan, and parses them after the shuffle. It writes the listings
together with a metadata row for each processed page, then derives the quarantine and state tables
from that metadata. A restart first completes the previous run's pending updates, so an interruption
never loses or duplicates rows. A late-arriving page resumes its scan where an earlier run stopped.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    get,
    lit,
    max_by,
    when,
)

from friperie.catalog.items import (
    FEED,
    ITEM_COLUMNS,
    MAX_PAGES,
    SCAN,
    listing_columns,
    parse_items,
    with_items,
)
from friperie.catalog.state import of_latest_run, build_state_updates, state_table
from friperie.catalog.taxonomy import (
    ALL,
    includes_category,
    invalid_tokens,
    label_categories,
)
from friperie.functions.ids import invalid_id_tokens, parse_id_list
from friperie.functions.payloads import UNREADABLE_VERDICTS
from friperie.operators.joins import join_lookup
from friperie.operators.paging import (
    select_scan_pages,
    mark_read_pages,
    prune_pages_to_scans,
    find_unprocessed_scans,
)
from friperie.operators.sequences import id_block, with_previous
from friperie.sources.scratch import run_concurrently, materialize
from friperie.sources.stored import (
    AppendTable,
    KeyedTable,
    explode_with_metadata_row,
    generate_write_label,
    filter_metadata_rows,
    select_with_metadata_row,
)

log = logging.getLogger(__name__)

MODES = ("delta", "full")
UNKNOWN_CATEGORY = "unknown_category"

_PAGE_COLUMNS = ("page_id", *SCAN, "page_no", "fetched_at")
_PAGE_STATUS_COLUMNS = (
    "reason",
    "payload",
    "is_read",
    "is_final",
    "is_new",
    "item_count",
    "top_id",
)


@dataclass(frozen=True)
class TargetedRun:
    """Configuration for a targeted collection run.

    `brands` is a list of ids or 'all'; `categories` is a comma-separated list of ids or 'all'. In
    'delta' mode a scan stops after the page containing the feed's last-seen listing, and the state
    is updated. In 'full' mode the state is neither read nor updated, and a scan is included only if
    its collector's category argument (`cats_arg`) covers the scan's category.
    """

    brands: Sequence[int] | str
    categories: str
    max_pages: int = MAX_PAGES
    mode: str = "delta"

    def __post_init__(self):
        if not self.brands or not (self.categories or "").strip():
            raise ValueError("a targeted run needs brands and categories")
        if isinstance(self.brands, str) and self.brands != ALL:
            raise ValueError(f"brands must be a list of ids or {ALL!r}")
        if self.mode not in MODES or self.max_pages < 1:
            raise ValueError(f"a run needs a mode out of {MODES} and at least one page")


class CatalogCollection:
    """The tables maintained by targeted runs under one output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.listings = AppendTable(spark, f"{output}/listings")
        self.quarantine = KeyedTable(spark, f"{output}/quarantine", ["page_id"])
        self.invalid_tokens = KeyedTable(
            spark, f"{output}/invalid_tokens", ["run_id", "cats_arg"]
        )
        self.state = state_table(spark, f"{output}/state")

    def collect_pages(
        self, pages: DataFrame, taxonomy: DataFrame, run: TargetedRun
    ) -> DataFrame:
        """Ingest the `pages` not read by an earlier run and return all stored listings."""
        pages = _filter_run_pages(pages, run)
        scans = init_scans(pages)
        if self.listings.exists():
            self._finish_last_run()
            page_metadata = filter_metadata_rows(self.listings.read(with_notes=True))
            scans = materialize(
                _find_resumable_scans(pages, page_metadata, run), "scans"
            )
            pages = prune_pages_to_scans(pages, scans, SCAN)
        if run.mode == "delta":
            scans = _with_stop_ids(
                scans, pages, self.state.read() if self.state.exists() else None
            )
            is_requested = lit(True)
        else:
            is_requested = (col("page_no") > 1) | includes_category(
                "cats_arg", col("category_id")
            )
        scans = scans.withColumn("mode", lit(run.mode))
        listings = read_scans(pages, scans, taxonomy, run.max_pages, is_requested)
        self.listings.append(listings, generate_write_label(run.mode))
        self._finish_last_run()
        return self.listings.read()

    def _finish_last_run(self) -> None:
        label = self.listings.writes()[-1].label
        page_metadata = filter_metadata_rows(
            self.listings.read_write(label, with_notes=True)
        )
        tasks = [
            lambda: self.quarantine.upsert(rejected_pages(page_metadata), label),
            lambda: self.invalid_tokens.upsert(invalid_tokens(page_metadata), label),
        ]
        if label.startswith("delta"):
            updates = build_state_updates(
                page_metadata.filter(col("is_read") & (col("page_no") == 1))
            )
            tasks.append(lambda: self.state.merge(updates, of_latest_run, label))
        run_concurrently(self.spark, *tasks)


def parse_and_validate_pages(labelled_pages: DataFrame) -> DataFrame:
    """Parse and validate labelled pages. Rejected pages get a `reason` and keep their payload."""
    parse_error = when(col("verdict").isin(*UNREADABLE_VERDICTS), col("verdict"))
    reason = parse_error.when(~col("known"), UNKNOWN_CATEGORY)
    pages = with_items(labelled_pages, ITEM_COLUMNS).withColumn("reason", reason)
    return pages.withColumn("payload", when(col("reason").isNotNull(), col("payload")))


def init_scans(pages: DataFrame) -> DataFrame:
    """Return the distinct scans in `pages` with the initial progress columns for `read_scans`."""
    initial_progress = {"pages_done": lit(0), "pages_stored": lit(0)}
    scans = pages.select(*SCAN).distinct().withColumns(initial_progress)
    return scans.withColumn("last_seen", lit(None).cast("bigint"))


def read_scans(
    pages: DataFrame,
    scans: DataFrame,
    taxonomy: DataFrame,
    max_pages: int,
    is_requested: Column,
) -> DataFrame:
    """Return all fields of the items read by `scans`, plus a metadata row per processed page.

    Each scan resumes after `pages_done` and ends with the page containing its `last_seen` id. Its
    first `pages_stored` pages produce no item rows, because those are already stored.
    """
    labelled_scans = label_categories(scans, taxonomy)
    page_numbers = range(1, max_pages + 1)
    fetches = select_scan_pages(
        pages, labelled_scans, SCAN, page_numbers, "fetched_at", "cats_arg", "payload"
    )
    parsed_pages = parse_and_validate_pages(
        fetches.filter("page_no > pages_done")
    ).withColumns(
        {
            "item_count": array_size("items"),
            "top_id": get("items", 0)["id"],
            "is_final": array_contains("items.id", col("last_seen")),
            "is_new": col("page_no") > col("pages_stored"),
        }
    )
    is_usable = (col("verdict") == "ok") & col("known") & is_requested
    next_page = col("pages_done") + 1
    parsed_pages = mark_read_pages(
        parsed_pages, ["scan"], is_usable, col("is_final"), next_page, max_pages
    )
    metadata_cols = dict.fromkeys(
        [*_PAGE_COLUMNS, *scans.columns, "cats_arg", *_PAGE_STATUS_COLUMNS]
    )
    rows = explode_with_metadata_row(
        parsed_pages, when(col("is_read") & col("is_new"), col("items")), metadata_cols
    )
    return select_with_metadata_row(
        rows, *_PAGE_COLUMNS, "category_name", "pos", *listing_columns()
    )


def rejected_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the pages to quarantine, with their full payload and rejection `reason`."""
    return page_metadata.filter(col("reason").isNotNull()).select(
        *_PAGE_COLUMNS, "reason", "payload"
    )


def _filter_run_pages(pages: DataFrame, run: TargetedRun) -> DataFrame:
    pages = pages.filter(col("page_no").between(1, run.max_pages))
    if run.mode == "delta":
        pages = pages.filter(col("cats_arg").isNotNull())
    if run.brands != ALL:
        pages = pages.filter(col("brand_id").isin(*run.brands))
    if run.categories.strip().lower() != ALL:
        raw_categories = lit(run.categories)
        parse_exprs = [parse_id_list(raw_categories), invalid_id_tokens(raw_categories)]
        category_ids, skipped_tokens = (
            pages.sparkSession.range(1).select(*parse_exprs).first()
        )
        if skipped_tokens:
            log.warning(
                "skipping invalid category tokens: %s", ", ".join(skipped_tokens)
            )
        if not category_ids:
            raise ValueError(f"no category id in {run.categories!r}")
        pages = pages.filter(col("category_id").isin(*category_ids))
    return pages


def _find_resumable_scans(
    pages: DataFrame, page_metadata: DataFrame, run: TargetedRun
) -> DataFrame:
    """Find open scans with a fetch not yet processed in this mode, without reading payloads.

    `pages_done` is tracked per mode, while `pages_stored` covers both modes. Pages with unknown
    categories are reprocessed, because the taxonomy may have been extended since.
    """
    same_mode = col("mode") == run.mode
    processed_pages = page_metadata.filter(
        same_mode & ~col("reason").eqNullSafe(UNKNOWN_CATEGORY)
    )
    pending_scans = find_unprocessed_scans(
        pages, processed_pages, SCAN, range(1, run.max_pages + 1)
    )
    progress = (
        page_metadata.filter("is_read")
        .groupBy(*SCAN)
        .agg(
            F.max(when(same_mode, col("page_no"))).alias("pages_done"),
            F.max("page_no").alias("pages_stored"),
            F.max("last_seen").alias("last_seen"),
            bool_or(same_mode & col("is_final")).alias("is_closed"),
        )
    )
    scans = pending_scans.join(progress, list(SCAN), "left").fillna(
        0, ["pages_done", "pages_stored"]
    )
    return scans.filter(~col("is_closed").eqNullSafe(True)).drop("is_closed")


def _with_stop_ids(
    scans: DataFrame, pages: DataFrame, state: DataFrame | None
) -> DataFrame:
    """Set each new scan's `last_seen` to the top id of the feed's previous scan, or the stored id.

    A readable first page is always read, so a scan's top id does not depend on where earlier scans
    stopped. Extracting the first-page ids up front therefore lets all scans be read in parallel.
    """
    first_pages = pages.filter(col("page_no") == 1).groupBy(*SCAN)
    top_ids = first_pages.agg(
        max_by(get(parse_items(["id"]), 0)["id"], "page_id").alias("top_id")
    )
    is_new = col("pages_done") == 0
    scan_bounds = scans.join(top_ids, list(SCAN), "left").withColumn(
        "top_id", when(is_new, col("top_id"))
    )
    scan_bounds = materialize(scan_bounds, "tops")
    scan_bounds = with_previous(
        scan_bounds, FEED, ["run_id"], id_block("run_id"), "top_id", "stop_id"
    )
    if state is not None:
        stop_id = coalesce("stop_id", "last_seen_item_id")
        scan_bounds = join_lookup(scan_bounds, state.drop("run_id"), FEED).withColumn(
            "stop_id", stop_id
        )
    last_seen = when(is_new, col("stop_id")).otherwise(col("last_seen"))
    return scan_bounds.withColumn("last_seen", last_seen).select(*scans.columns)
