"""Sessionize error responses into episodes, which indicate gaps in a collector's data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from friperie.functions.file_names import parent_folder
from friperie.functions.numbers import floor_div
from friperie.functions.times import day_of, to_epoch
from friperie.logs.responses import (
    FIRST_ERROR_STATUS,
    RATE_LIMITED_STATUS,
    parse_log_names,
)
from friperie.sources.scratch import staged
from friperie.sources.stored import KeyedTable
from friperie.streaming.job import StreamJob

MAX_GAP_SECONDS = 300


class ErrorEpisodes(StreamJob):
    """Maintain open and closed error episodes per log folder; a late log can merge two episodes.

    An episode is stored once for each day it spans, so a micro-batch reads and rewrites only the
    episodes on the days around its own logs, regardless of the length of the folder's history.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        keys = ["folder", "day", "started_at"]
        bucket_key = struct("folder", "day")
        self.episodes = KeyedTable(
            spark, f"{output}/episodes", keys, part_by=bucket_key
        )

    def start(self, log_files: DataFrame) -> StreamingQuery:
        """Start processing a stream of log files; only their paths are read."""
        return self._start_batches(errors_to_episodes(log_files), self.apply)

    def apply(self, errors: DataFrame, label: str) -> None:
        """Merge one micro-batch with any overlapping or adjacent stored episodes."""
        if not self.episodes.exists():
            self.episodes.upsert(_explode_by_day(merge_episodes(errors)), label)
            return
        with staged(merge_episodes(errors), "episodes") as incoming_df:
            affected_days = _explode_by_day(incoming_df, MAX_GAP_SECONDS).select(
                "folder", "day"
            )
            existing_df = self.episodes.read(only=affected_days).drop("day").distinct()
            merged_df = merge_episodes(existing_df.unionByName(incoming_df))
            self.episodes.upsert(
                _explode_by_day(merged_df), label, cleared=_explode_by_day(existing_df)
            )

    def read(self) -> DataFrame:
        """Read all episodes recorded so far, one row per episode."""
        return (
            self.episodes.read().filter(col("day") == day_of("started_at")).drop("day")
        )


def _explode_by_day(episodes: DataFrame, margin_seconds: int = 0) -> DataFrame:
    margin = make_dt_interval(secs=lit(margin_seconds))
    days = sequence(
        day_of(col("started_at") - margin), day_of(col("ended_at") + margin)
    )
    return episodes.withColumn("day", explode(days))


def errors_to_episodes(log_files: DataFrame) -> DataFrame:
    """Convert each error log into a single-event episode."""
    logs = parse_log_names(log_files.select("file_path"))
    errors = logs.filter(col("status") >= FIRST_ERROR_STATUS).select(
        parent_folder("file_path").alias("folder"),
        col("logged_at").alias("started_at"),
        col("logged_at").alias("ended_at"),
        lit(1).cast("bigint").alias("log_count"),
        (col("status") == RATE_LIMITED_STATUS)
        .cast("bigint")
        .alias("rate_limited_count"),
    )
    return errors.filter(col("folder").isNotNull())


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge episodes within each folder that overlap or are at most `MAX_GAP_SECONDS` apart.

    Episodes starting in the same time bucket of that length always merge, so they are aggregated
    first. This limits the window input to 288 rows per folder and day, regardless of log volume.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("log_count").alias("log_count"),
        F.sum("rate_limited_count").alias("rate_limited_count"),
    ]
    start = to_epoch("started_at")
    buckets = episodes.groupBy(
        "folder", floor_div(start, MAX_GAP_SECONDS).alias("slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy("folder").orderBy("slot")
    max_prior_end = F.max(to_epoch("ended_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = buckets.withColumn(
        "is_new", start - max_prior_end > MAX_GAP_SECONDS
    ).withColumn("episode", count_if("is_new").over(window))
    return sessionized_df.groupBy("folder", "episode").agg(*agg_exprs).drop("episode")
