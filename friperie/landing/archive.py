"""Archive of raw catalog responses, keyed by the path {brand}/{category}/{time}_p{page}.json."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    substring_index,
    xxhash64,
)

from friperie.functions.file_names import parse_payload_path, payload_path
from friperie.operators.joins import join_lookup
from friperie.operators.reshape import evaluate_once
from friperie.sources.loose_files import read_files, stream_files
from friperie.sources.scratch import materialize
from friperie.sources.stored import KeyedTable


class PayloadArchive:
    """A Parquet table of payloads, keyed by relative path and clustered by brand and category.

    One file per response would create billions of small files. Compacting them keeps scans fast,
    and Parquet statistics on `feed_folder` still allow data skipping for a single brand or feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["file_path"], cluster_by=["feed_folder"])

    def add(self, pages: DataFrame) -> None:
        """Upsert non-null payloads, keeping the most recently ingested page for each path."""
        path = payload_path("brand_id", "category_id", "fetched_at", "page_no")
        payloads = pages.filter(col("payload").isNotNull()).withColumn(
            "file_path", path
        )
        # Duplicate paths are rare, so resolve them separately, without the payload column.
        duplicate_paths = (
            payloads.groupBy("file_path")
            .agg(F.max("page_id").alias("winner"), count("*").alias("pages"))
            .filter(col("pages") > 1)
        )
        deduplicated = join_lookup(
            payloads, materialize(duplicate_paths, "shared-paths"), ["file_path"]
        )
        deduplicated = deduplicated.filter(
            col("page_id") == coalesce("winner", "page_id")
        )
        feed_folder = format_string("%d/%d/", "brand_id", "category_id").alias(
            "feed_folder"
        )
        self.table.upsert(deduplicated.select(feed_folder, "file_path", "payload"))

    def read(
        self, brand_id: int | None = None, category_id: int | None = None
    ) -> DataFrame:
        """Read archived responses with path metadata, optionally filtered by brand or category."""
        archived = self.table.read()
        if brand_id is not None:
            archived = archived.filter(col("feed_folder").startswith(f"{brand_id}/"))
        if category_id is not None:
            archived = archived.filter(col("feed_folder").endswith(f"/{category_id}/"))
        return _with_request_details(archived)


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw response files written by a collector into the archive schema."""
    return _to_archive_rows(read_files(spark, folder, "*.json"))


def stream_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw response files as a stream of pages, using a hash of the path as `page_id`."""
    responses = _to_archive_rows(stream_files(spark, folder, "*.json"))
    return responses.withColumn("page_id", xxhash64("file_path"))


def _to_archive_rows(raw_files: DataFrame) -> DataFrame:
    path = substring_index("source_file", "/", -3).alias("file_path")
    return _with_request_details(raw_files.select(path, col("text").alias("payload")))


def _with_request_details(files: DataFrame) -> DataFrame:
    files = evaluate_once(files, "request", parse_payload_path("file_path"))
    return files.filter(col("request").isNotNull()).select(
        "file_path", "request.*", "payload"
    )
