"""Streaming jobs that deduplicate and aggregate catalog listing observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, timestamp_seconds, unix_date
from pyspark.sql.streaming import StreamingQuery

from friperie.catalog.listings import has_euro_price
from friperie.functions.times import day_of
from friperie.sources.stored import KeyedTable
from friperie.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400


class DailyListingDeduplication(StreamJob):
    """Deduplicate observations by listing and day, keeping the first to arrive."""

    def start(
        self, sightings: DataFrame, lateness: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of listing observations.

        `lateness` is the watermark delay, such as '3 days'. Once the watermark reaches a day, its
        keys are evicted from state and its late rows are dropped. Without it, state is unbounded.
        """
        df = sightings.filter(col("id").isNotNull()).select(
            "brand_id",
            "id",
            day_of("collected_at").alias("seen_date"),
            "row_id",
            "category_id",
            "price_amount",
        )
        df = _deduplicate_within_batches(df, ["brand_id", "id", "seen_date"])
        # A watermark requires a timezone-aware timestamp, and only evicts state if that column is
        # part of the deduplication key.
        midnight = timestamp_seconds(
            unix_date("seen_date").cast("bigint") * _SECONDS_PER_DAY
        )
        df = df.withColumn("day", midnight)
        if lateness:
            df = df.withWatermark("day", lateness)
        deduplicated = df.dropDuplicates(["brand_id", "id", "day"]).drop("day")
        return self._start_appending(deduplicated, f"{self.output}/sightings")

    def read(self) -> DataFrame:
        """Read the deduplicated observations written so far."""
        return self.spark.read.parquet(f"{self.output}/sightings")


def _deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch.

    Streaming `dropDuplicates` shuffles every row, so all duplicates of a hot key would go to one
    task. This step limits that skew to one row per key from each Arrow batch.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


class DailyPrices(StreamJob):
    """Maintain a price summary per category and collection date.

    There is no watermark, so any late-arriving row updates its day. The state store holds one
    entry per summary row.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.summary = KeyedTable(
            spark, f"{output}/summary", ["category_id", "seen_date"]
        )

    def start(self, sightings: DataFrame) -> StreamingQuery:
        """Start the query on a stream of listing observations."""
        daily_stats = (
            sightings.filter(has_euro_price())
            .groupBy("category_id", day_of("collected_at").alias("seen_date"))
            .agg(
                count("*").alias("row_count"),
                F.min("price_amount").alias("min_price"),
                F.max("price_amount").alias("max_price"),
                avg("price_amount").alias("avg_price"),
            )
        )
        return self._start_batches(daily_stats, self._store, mode="update")

    def _store(self, updated_stats: DataFrame, batch_label: str) -> None:
        # Omit the batch label: a replayed batch must be fully evaluated, or Spark's state store
        # misses its updates. The replay is idempotent because it upserts the same values.
        self.summary.upsert(updated_stats)
