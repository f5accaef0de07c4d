"""Streaming jobs that process search listing snapshots and their detail pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from friperie.conditions.detail_pages import latest_conditions, parse_conditions
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.reshape import union_by_name
from friperie.operators.sequences import id_block
from friperie.search.snapshots import SIGHTING_ORDER, current_listings, listing_url
from friperie.sources.scratch import run_concurrently, staged
from friperie.sources.stored import KeyedTable
from friperie.streaming.job import StreamJob

_PAGE_COLUMNS = ("fetched_at", "condition")


class SoldListings(StreamJob):
    """Record when each listing is first observed as sold, and its last asking price before that.

    A late-arriving file can move a sale to an earlier day, so `sightings` retains up to one unsold
    and one sold row per listing and day, until the sale.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.sightings = KeyedTable(
            spark, f"{output}/sightings", ["id"], part_by=id_block("id")
        )
        self.sales = KeyedTable(spark, f"{output}/sales", ["id"])

    def start(self, snapshots: DataFrame) -> StreamingQuery:
        """Start the query on a stream of search snapshots."""
        rows = snapshots.select(
            "id", "sold", *SIGHTING_ORDER, "brand_id", "price_cents"
        )
        return self._start_batches(rows.dropna(subset=["id", "sold"]), self.apply)

    def apply(self, rows: DataFrame, batch_label: str) -> None:
        """Merge one micro-batch and recompute sales for the affected listings."""
        self.sightings.merge(rows, _filter_observations_until_sale, batch_label)
        self.sales.upsert(
            _derive_sales(self.sightings.read_write(batch_label)), batch_label
        )


def _filter_observations_until_sale(rows: DataFrame) -> DataFrame:
    is_sold = col("sold")
    day = col("snapshot_date")
    # Within each day, keep the earliest sold row and the latest unsold row.
    precedence = when(is_sold, bitwise_not("row_id")).otherwise(col("row_id"))
    daily_observations = keep_latest(
        rows, ["id", "sold", "snapshot_date"], [precedence]
    )
    sale_day = F.min(when(is_sold, day)).over(Window.partitionBy("id"))
    should_keep = coalesce((day < sale_day) | (is_sold & (day == sale_day)), lit(True))
    return (
        daily_observations.withColumn("matters", should_keep)
        .filter("matters")
        .drop("matters")
    )


def _derive_sales(observations: DataFrame) -> DataFrame:
    sold_date = when(col("sold"), col("snapshot_date"))
    open_date = when(~col("sold"), col("snapshot_date"))
    listings = observations.groupBy("id").agg(
        min_by("brand_id", sold_date).alias("brand_id"),
        F.min(sold_date).alias("sold_date"),
        min_by("price_cents", sold_date).alias("sold_cents"),
        F.max(open_date).alias("last_open_date"),
        max_by("price_cents", open_date).alias("last_open_cents"),
    )
    return listings.filter(col("sold_date").isNotNull())


class ConditionEnrichment(StreamJob):
    """Enrich each current listing with the condition from its latest detail page.

    A page can arrive any time before or after its listing, so a stream-stream join would need
    unbounded state on both sides. Instead, both sides are stored as tables, and each micro-batch
    re-enriches the listings affected by either input. `addresses` maps each URL to the listings
    that have used it.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.conditions = KeyedTable(
            spark, f"{output}/conditions", ["url"], part_by="url"
        )
        self.addresses = KeyedTable(
            spark, f"{output}/addresses", ["url", "id"], part_by="url"
        )
        self.listings = KeyedTable(
            spark, f"{output}/listings", ["id"], part_by=id_block("id")
        )

    def start(self, snapshots: DataFrame, detail_pages: DataFrame) -> StreamingQuery:
        """Start one query over both streams so that each table has a single writer."""
        listings = snapshots.filter(col("id").isNotNull())
        listings = listings.select(
            "id", *SIGHTING_ORDER, "brand_id", listing_url().alias("url")
        )
        pages = parse_conditions(detail_pages).drop("entry_count")
        return self._start_batches(union_by_name(listings, pages), self.apply)

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        """Merge one micro-batch, reading its HTML only once. Rows with a null `id` are pages."""
        with staged(batch, "arrivals") as staged_batch:
            pages = staged_batch.filter(col("id").isNull()).select(
                "url", *_PAGE_COLUMNS
            )
            listings = current_listings(staged_batch).drop(*_PAGE_COLUMNS)
            run_concurrently(
                self.spark,
                lambda: self.conditions.merge(pages, latest_conditions, batch_label),
                lambda: self.addresses.merge(
                    listings.dropna(subset=["url"]),
                    _get_latest_per_url_and_id,
                    batch_label,
                ),
            )
            affected = listings.unionByName(
                self.addresses.read(only=pages.select("url"))
            )
            enriched = join_lookup(
                affected, self.conditions.read(only=staged_batch.select("url")), ["url"]
            )
            with staged(enriched, "enriched") as enriched:
                self.listings.merge(
                    enriched, _get_latest_enriched_listings, batch_label
                )


def _get_latest_per_url_and_id(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, ["url", "id"], SIGHTING_ORDER)


def _get_latest_enriched_listings(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, ["id"], [*SIGHTING_ORDER, "fetched_at"])
