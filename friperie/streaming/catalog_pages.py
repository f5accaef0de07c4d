"""Streaming jobs that process catalogue pages as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from friperie.catalog.ingest import accepted_items, rejected_items, validate_items
from friperie.catalog.items import FEED, flatten_items
from friperie.catalog.listings import LISTING_KEY, has_euro_price, priced_listings
from friperie.catalog.state import state_table
from friperie.functions.numbers import to_cents
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.sequences import id_block
from friperie.sources.scratch import run_concurrently, create_scratch_folder, staged
from friperie.sources.stored import AppendTable, KeyedTable
from friperie.streaming.job import StreamJob

_ALERT_COLUMNS = ("page_id", "pos", "id", "brand_id", "fetched_at")


class CatalogIngest(StreamJob):
    """Maintain the latest row for each listing and the last-seen item ID for each feed."""

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.listings = KeyedTable(
            spark, f"{output}/listings", LISTING_KEY, part_by="brand_id"
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine")
        self.state = state_table(spark, f"{output}/state")

    def start(self, pages: DataFrame, taxonomy: DataFrame) -> StreamingQuery:
        """Start ingesting a stream of catalogue pages."""
        return self._start_batches(
            pages, lambda batch, label: self.apply(batch, taxonomy, label)
        )

    def apply(self, pages: DataFrame, taxonomy: DataFrame, label: str) -> None:
        """Write one micro-batch, parsing its payloads once for all three tables."""
        with staged(validate_items(pages, taxonomy), "items") as validated_items:
            self._store(validated_items, label)

    def _store(self, validated_items: DataFrame, label: str) -> None:
        items = accepted_items(validated_items)
        observations = items.withColumnRenamed(
            "fetched_at", "last_seen_at"
        ).withColumns(
            {
                "first_seen_at": col("last_seen_at"),
                "page_count": lit(None).cast("bigint"),
            }
        )
        feed_cursors = items.filter((col("page_no") == 1) & (col("pos") == 0)).select(
            *FEED,
            col("id").alias("last_seen_item_id"),
            col("fetched_at").alias("updated_at"),
            "page_id",
        )
        run_concurrently(
            self.spark,
            lambda: self.listings.merge(observations, _merge_observations, label),
            lambda: self.quarantine.append(rejected_items(validated_items), label),
            lambda: self.state.merge(feed_cursors, _get_latest_feed_cursors, label),
        )


def _merge_observations(rows: DataFrame) -> DataFrame:
    """Return the latest row per listing, with its earliest `first_seen_at` and total `page_count`.

    Existing rows have a `page_count`. It is null for new rows, which count by distinct `page_id`.
    """
    new_page_count = count_distinct(when(col("page_count").isNull(), col("page_id")))
    listing_stats = rows.groupBy(*LISTING_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        (new_page_count + coalesce(F.sum("page_count"), lit(0))).alias("page_count"),
    )
    latest_df = keep_latest(rows, LISTING_KEY, ["last_seen_at", "page_id", "pos"])
    return latest_df.drop("first_seen_at", "page_count").join(
        listing_stats, list(LISTING_KEY)
    )


def _get_latest_feed_cursors(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, FEED, ["updated_at", "page_id"])


class PriceDropAlerts(StreamJob):
    """Record an alert for each incoming item priced well below its saved listing price."""

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.alerts = AppendTable(spark, f"{output}/alerts")

    def start(
        self, pages: DataFrame, saved: DataFrame, min_drop_pct: int = 10
    ) -> StreamingQuery:
        """Compare a stream of pages with a snapshot of the `saved` observations taken at startup.

        The latest saved prices are bucketed by ID once, so each micro-batch reads only the buckets
        it needs.
        """
        folder = create_scratch_folder(self.spark, "saved-prices")
        prices = KeyedTable(self.spark, folder, ["id"], part_by=id_block("id"))
        saved_cents = to_cents("price_amount").alias("saved_cents")
        prices.upsert(priced_listings(saved, []).select("id", saved_cents))

        def process_batch(batch: DataFrame, label: str) -> None:
            new_price, old_price = (
                col(name).cast("decimal(20,0)") for name in ("new_cents", "saved_cents")
            )
            with staged(batch, "offers") as offers:
                matched_df = join_lookup(
                    offers, prices.read(only=offers.select("id")), ["id"], "inner"
                )
                price_drops = matched_df.filter(
                    new_price * 100 <= old_price * (100 - min_drop_pct)
                )
                self.alerts.append(
                    price_drops.select(*_ALERT_COLUMNS, "saved_cents", "new_cents"),
                    label,
                )

        offer_fields = ["id", "price_amount", "price_currency"]
        items = flatten_items(
            pages, ["page_id", "brand_id", "fetched_at"], offer_fields
        )
        items = items.filter(has_euro_price()).select(
            *_ALERT_COLUMNS, to_cents("price_amount").alias("new_cents")
        )
        return self._start_batches(items, process_batch)

    def read(self) -> DataFrame:
        """Read all alerts recorded so far."""
        return self.alerts.read()
