"""Checkpoint and resume walks over the whole flat taxonomy."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from friperie.catalog.collection import init_scans, read_scans, rejected_pages
from friperie.catalog.items import (
    FEED,
    ITEM_COLUMNS,
    MAX_PAGES,
    PAGE_SIZE,
    SCAN,
    cast_to_item_types,
)
from friperie.catalog.taxonomy import categories, label_categories
from friperie.functions.numbers import floor_div
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.sources.csv_files import CsvExports
from friperie.sources.scratch import run_concurrently, materialize
from friperie.sources.stored import (
    AppendTable,
    KeyedTable,
    generate_write_label,
    filter_metadata_rows,
)

log = logging.getLogger(__name__)

WALK_KEY = ("run_id", "brand_id")
EXPORT_COLUMNS = (*ITEM_COLUMNS, "category_id", "category_name")

# Collected rows sort after imported rows, whose `page_id` is null.
_APPEND_ORDER = ("page_id", "row_id")


def last_positions(listings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return each brand's last collected category and the estimated pages collected for it."""
    feed_stats = listings.groupBy(*FEED).agg(
        F.max("row_id").alias("last_row_id"), count("*").alias("category_rows")
    )
    latest = keep_latest(
        feed_stats, ["brand_id"], ["last_row_id"], brand_rows=F.sum("category_rows")
    )
    return label_categories(latest, taxonomy).select(
        "brand_id",
        "last_row_id",
        "category_id",
        "category_name",
        "category_rows",
        "brand_rows",
        floor_div("category_rows", PAGE_SIZE).alias("estimated_pages"),
    )


class TaxonomyWalk:
    """Manage the checkpoint, quarantine, report and exports for every brand's taxonomy walk.

    Imported rows are identified by `row_id`, and collected rows by `page_id` and `pos`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.listings = AppendTable(
            spark, f"{output}/checkpoint", cluster_by=["brand_id"]
        )
        self.quarantine = KeyedTable(spark, f"{output}/quarantine", ["page_id"])
        self.report = KeyedTable(spark, f"{output}/report", ["brand_id"])
        self.exports = CsvExports(
            spark, f"{output}/csv", WALK_KEY, [*WALK_KEY, "export_name"]
        )

    def import_saved(self, saved: DataFrame, taxonomy: DataFrame) -> None:
        """Import rows that earlier runs saved elsewhere; a second import is a no-op."""
        labelled = label_categories(cast_to_item_types(saved), taxonomy).drop("known")
        page_defaults = {"page_id": lit(None).cast("bigint"), "pos": lit(0)}
        self.listings.append(labelled.withColumns(page_defaults), "imported")

    def load(self, brand_id: int) -> DataFrame:
        """Load the checkpoint for one brand."""
        return self.listings.read().filter(col("brand_id") == brand_id)

    def resume(
        self, pages: DataFrame, taxonomy: DataFrame, start_category: int | None = None
    ) -> DataFrame:
        """Append the rest of each brand's walk and return the updated checkpoint.

        Each brand resumes at the category of its last saved row, or at `start_category` if given.
        Pages already in the checkpoint are not appended again.
        """
        walk_pages = pages.filter(
            col("cats_arg").isNull() & col("page_no").between(1, MAX_PAGES)
        )
        checkpoint = self.listings.read() if self.listings.exists() else None
        scans = _skip_completed_categories(
            init_scans(walk_pages), checkpoint, taxonomy, start_category
        )
        if self._walks():
            self._finish_last_walk()
            progress = checkpoint.groupBy(*SCAN).agg(
                F.max("page_no").alias("pages_stored")
            )
            scans = join_lookup(scans.drop("pages_stored"), progress, SCAN).fillna(
                {"pages_stored": 0}
            )
        scans = scans.select(*init_scans(walk_pages).columns)
        new_rows = read_scans(walk_pages, scans, taxonomy, MAX_PAGES, lit(True))
        new_rows = new_rows.withColumnRenamed("fetched_at", "collected_at")
        self.listings.append(
            new_rows.withColumn("row_id", lit(None).cast("bigint")),
            generate_write_label("walk"),
        )
        self._finish_last_walk()
        log.info(
            "categories, pages and items of each brand are reported in %s",
            self.report.path,
        )
        return self.listings.read()

    def export(self, taxonomy: DataFrame, which: Column | None = None) -> None:
        """Export `EXPORT_COLUMNS` of the stored walks to CSV, optionally filtered by `which`.

        A walk is one run for a brand. Its rows are in traversal order, and its `export_name`
        combines the brand and the number of pages read. Re-exporting overwrites only that export.
        """
        df = self.listings.read().filter(col("page_id").isNotNull())
        df = df if which is None else df.filter(which)
        export_name = concat_ws("_", "brand_id", count_if(col("pos") == 0)).alias(
            "export_name"
        )
        df = join_lookup(
            df,
            materialize(df.groupBy(*WALK_KEY).agg(export_name), "export-names"),
            WALK_KEY,
        )
        df = join_lookup(
            df, categories(taxonomy).select("category_id", "ord"), ["category_id"]
        )
        self.exports.export(df, ["ord", "page_no", "pos"], EXPORT_COLUMNS)

    def _walks(self) -> list[str]:
        return [
            write.label
            for write in self.listings.writes()
            if write.label.startswith("walk")
        ]

    def _finish_last_walk(self) -> None:
        label = self._walks()[-1]
        page_metadata = filter_metadata_rows(
            self.listings.read_write(label, with_notes=True)
        ).filter("is_new")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.upsert(rejected_pages(page_metadata), label),
            lambda: self.report.upsert(_walk_report(page_metadata), label),
        )


def _skip_completed_categories(
    scans: DataFrame,
    checkpoint: DataFrame | None,
    taxonomy: DataFrame,
    start_category: int | None,
) -> DataFrame:
    """Filter out scans of categories whose last taxonomy row precedes the brand's resume point."""
    category_order = categories(taxonomy)
    if start_category is not None:
        start_row = category_order.filter(col("category_id") == start_category).first()
        if start_row is None:
            raise ValueError(f"unknown start category {start_category}")
        scans = scans.withColumn("ord", lit(start_row.ord))
    elif checkpoint is not None:
        feeds = checkpoint.groupBy(*FEED).agg(
            *(F.max(name).alias(name) for name in _APPEND_ORDER)
        )
        latest = keep_latest(feeds, ["brand_id"], _APPEND_ORDER, ["category_id"])
        resume_points = join_lookup(
            latest, category_order, ["category_id"], "inner"
        ).select("brand_id", "ord")
        scans = join_lookup(scans, resume_points, ["brand_id"])
    else:
        return scans
    scans = join_lookup(
        scans, category_order.select("category_id", "last_ord"), ["category_id"]
    )
    is_completed = (col("last_ord") < col("ord")).eqNullSafe(True)
    return scans.filter(~is_completed).drop("ord", "last_ord")


def _walk_report(page_metadata: DataFrame) -> DataFrame:
    return page_metadata.groupBy("brand_id").agg(
        count_distinct("category_id").alias("categories_processed"),
        count_if("is_read").alias("pages_collected"),
        F.sum(when(col("is_read"), col("item_count")).otherwise(0)).alias(
            "items_collected"
        ),
    )
