"""Resume a taxonomy-driven search run after its last saved category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from friperie.operators.joins import join_lookup, cross_join_dimension
from friperie.operators.latest import keep_first
from friperie.operators.paging import prune_pages_to_scans, find_unprocessed_scans
from friperie.operators.reshape import union_by_name
from friperie.search.collection import read_requests
from friperie.search.requests import PAGE_NUMBERS, REQUEST_KEY, is_whole_brand
from friperie.search.snapshots import FILE_KEY, file_precedence
from friperie.search.taxonomy import LEVELS, label_requests, join_all_taxonomy_matches
from friperie.sources.scratch import materialize
from friperie.sources.stored import KeyedTable, filter_metadata_rows

# `continues` identifies the file that a restart extends; it is null if the brand has no file.
_RESUMED_FILE_KEY = ("brand_id", "continues")


def resume_points(snapshots_df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return each brand's latest file with its `resume_ord`, null if the brand must start over.

    `resume_ord` identifies the first taxonomy row whose names match the file's most recently
    started category.
    """
    category_starts = snapshots_df.groupBy(*FILE_KEY, *LEVELS).agg(
        F.min("row_id").alias("first_row_id")
    )
    sort_cols = [*file_precedence(), -col("first_row_id").cast("decimal(30,0)")]
    latest_categories = keep_first(category_starts, ["brand_id"], sort_cols)
    category_ordinals = taxonomy.groupBy(*LEVELS).agg(F.min("ord").alias("resume_ord"))
    return join_lookup(
        latest_categories, category_ordinals, LEVELS, nulls_match=True
    ).select(*FILE_KEY, "resume_ord")


def remaining_categories(snapshots_df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the taxonomy rows still to be ingested for each brand that has a saved file."""
    resume_points_df = resume_points(snapshots_df, taxonomy).select(
        "brand_id", "resume_ord"
    )
    remaining_df = cross_join_dimension(
        resume_points_df, taxonomy.select("ord", *LEVELS)
    ).filter(_is_remaining())
    return remaining_df.select("brand_id", "ord", "resume_ord", *LEVELS)


class SearchRestart:
    """Stores the rows that restarts add to each brand's latest file, and the completed files.

    Only new rows are persisted in `progress`. They reference the file they extend, so they are
    ignored once the brand has a newer file. New rows have `page_id`, `pos` and the `ord` of the
    taxonomy row they were ingested under.
    """

    def __init__(self, spark: SparkSession, output: str):
        brand_key = ["brand_id"]
        self.progress = KeyedTable(
            spark, f"{output}/progress", ["continues", *REQUEST_KEY]
        )
        self.completed = KeyedTable(
            spark, f"{output}/completed", brand_key, cluster_by=brand_key
        )

    def resume(
        self, snapshots_df: DataFrame, pages: DataFrame, taxonomy: DataFrame
    ) -> DataFrame:
        """Ingest each brand's remaining categories and return its latest file plus all progress.

        A request is reprocessed only if it has a new fetch, so late-arriving pages are picked up
        and incremental runs produce the same rows as a single run. `pages` must contain every page
        of the reprocessed requests.
        """
        resume_points_df = materialize(
            resume_points(snapshots_df, taxonomy), "resume-points"
        )
        file_name = concat_ws(" ", "file_kind", "snapshot_date").alias("continues")
        start_positions = resume_points_df.select("brand_id", file_name, "resume_ord")
        pages = pages.filter(~is_whole_brand())
        brands_without_file = (
            pages.select("brand_id")
            .distinct()
            .join(start_positions, "brand_id", "left_anti")
        )
        resumed_keys = union_by_name(start_positions, brands_without_file).select(
            *_RESUMED_FILE_KEY
        )

        if self.progress.exists():
            page_metadata = filter_metadata_rows(
                self.progress.read(with_notes=True, only=resumed_keys)
            )
            pending_requests = find_unprocessed_scans(
                pages, page_metadata, REQUEST_KEY, PAGE_NUMBERS
            )
            pending_requests = materialize(
                _remaining_requests(pending_requests, start_positions, taxonomy),
                "requests",
            )
            pages = prune_pages_to_scans(pages, pending_requests, REQUEST_KEY)
        else:
            pending_requests = _remaining_requests(
                pages.select(*REQUEST_KEY).distinct(), start_positions, taxonomy
            )
        self.progress.upsert(read_requests(pages, pending_requests))
        progress_df = self.progress.read(only=resumed_keys).drop("continues")
        return union_by_name(
            join_lookup(snapshots_df, resume_points_df, FILE_KEY, "left_semi"),
            progress_df,
        )

    def complete(self, resumed_df: DataFrame) -> DataFrame:
        """Publish the result of `resume` as one file per brand, using its latest snapshot date."""
        latest_dates = resumed_df.groupBy("brand_id").agg(
            F.max("snapshot_date").alias("snapshot_date")
        )
        dated_df = join_lookup(
            resumed_df.drop("snapshot_date"), latest_dates, ["brand_id"]
        )
        self.completed.upsert(dated_df.withColumn("file_kind", lit("full")))
        return self.completed.read()


def _remaining_requests(
    requests_df: DataFrame, start_positions: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return requests matching a taxonomy row past their brand's resume point, with the first match."""
    matched_df = join_all_taxonomy_matches(
        join_lookup(requests_df, start_positions, ["brand_id"]), taxonomy
    ).filter(_is_remaining())
    return label_requests(
        keep_first(matched_df.drop("resume_ord"), REQUEST_KEY, ["ord"]), taxonomy
    )


def _is_remaining() -> Column:
    return col("resume_ord").isNull() | (col("ord") > col("resume_ord"))
