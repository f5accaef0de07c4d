"""Run each streaming job on the tables in a data directory, writing to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from friperie.catalog.listings import LISTING_KEY
from friperie.sources.scratch import create_scratch_folder
from friperie.sources.tables import read_table, stream_table
from friperie.streaming.catalog_pages import CatalogIngest, PriceDropAlerts
from friperie.streaming.error_episodes import ErrorEpisodes
from friperie.streaming.search_listings import ConditionEnrichment, SoldListings
from friperie.streaming.shop_stock import ShopStock
from friperie.streaming.sightings import DailyPrices, DailyListingDeduplication


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed catalog pages and return the current listings.

    Returns one row per brand, category and listing, taken from the latest fetch, with its
    first-seen time and page count. Each micro-batch also advances the feeds' last-seen IDs and
    quarantines invalid records.
    """
    job = CatalogIngest(spark, create_scratch_folder(spark, "stream-ingest"))
    pages = stream_table(spark, data_dir, "catalog_pages")
    job.start(pages, read_table(spark, data_dir, "catalog_taxonomy")).awaitTermination()
    detail_columns = ["category_name", "page_id", "title", "price_amount"]
    tracking_columns = ["first_seen_at", "last_seen_at", "page_count"]
    return job.listings.read().select(*LISTING_KEY, *detail_columns, *tracking_columns)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming item priced at least 10% below its stored listing price.

    Both prices must be in euros and are compared in cents. One row per page and item is appended
    exactly once.
    """
    job = PriceDropAlerts(spark, create_scratch_folder(spark, "stream-price-drops"))
    pages = stream_table(spark, data_dir, "catalog_pages")
    job.start(pages, read_table(spark, data_dir, "catalog_listings")).awaitTermination()
    return job.read()


def stream_listing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalog observations to one row per listing and day.

    The first row to arrive for a brand, listing and day is appended; later duplicates are dropped.
    This run has no watermark, so every key stays in state. `DailyListingDeduplication.start` also
    accepts a watermark delay.
    """
    job = DailyListingDeduplication(
        spark, create_scratch_folder(spark, "stream-sightings")
    )
    job.start(stream_table(spark, data_dir, "catalog_listings")).awaitTermination()
    return job.read()


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price summary for each catalog category.

    Computes the count and the min, max and mean price of all rows priced in euros, by collection
    date. Late-arriving rows update their day in the stored summary.
    """
    job = DailyPrices(spark, create_scratch_folder(spark, "stream-daily-prices"))
    job.start(stream_table(spark, data_dir, "catalog_listings")).awaitTermination()
    return job.summary.read()


def stream_sold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each search listing was first observed as sold, with its last asking price.

    Returns one row per sold listing. `last_open_date` and `last_open_cents` come from the latest
    unsold observation on an earlier day, and are null if there is none.
    """
    job = SoldListings(spark, create_scratch_folder(spark, "stream-sales"))
    job.start(stream_table(spark, data_dir, "search_snapshots")).awaitTermination()
    return job.sales.read()


def stream_condition_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both input streams and return each current search listing with its condition.

    A listing is stored immediately, with a null condition if its detail page has not arrived. The
    condition is backfilled when the page arrives and updated by any newer page.
    """
    job = ConditionEnrichment(spark, create_scratch_folder(spark, "stream-conditions"))
    snapshots = stream_table(spark, data_dir, "search_snapshots")
    job.start(
        snapshots, stream_table(spark, data_dir, "detail_pages")
    ).awaitTermination()
    return job.listings.read().select(
        "id", "brand_id", "url", "fetched_at", "condition"
    )


def stream_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each collector's error responses into episodes.

    Logs from the same folder with a status of 400 or above belong to one episode as long as they
    are at most five minutes apart. Data collected during an episode is likely to be incomplete.
    """
    job = ErrorEpisodes(spark, create_scratch_folder(spark, "stream-episodes"))
    job.start(stream_table(spark, data_dir, "response_logs")).awaitTermination()
    return job.read()


def stream_shop_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the shop page stream and return each shop's current stock.

    A shop's stock is replaced in full, and only once a newer run is complete. Returns one row per
    article in the current run, with the time of the first complete run that contained it. The
    stored table has all 27 article columns.
    """
    job = ShopStock(spark, create_scratch_folder(spark, "stream-shop-stock"))
    pages = stream_table(spark, data_dir, "shop_history_pages")
    job.start(pages, read_table(spark, data_dir, "brands")).awaitTermination()
    article_columns = ["product_id", "article_title", "state", "price_eur"]
    return job.stock.read().select(
        "brand_id", "article_id", "run_id", "run_at", *article_columns, "first_seen_at"
    )
