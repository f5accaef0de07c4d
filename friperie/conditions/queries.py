"""Item condition queries over a data directory. The export is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from friperie.conditions import detail_pages
from friperie.sources.scratch import create_scratch_folder
from friperie.sources.tables import read_table, read_tables, table_path


def page_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item condition from the latest detail page for each listing URL.

    The first product detail entry containing 'état' is mapped to the four-level scale using
    `scale.CONDITION_RULES`, or to 'unmapped' if no keyword matches. The result has one row per URL.
    A failed fetch never replaces an earlier successful one.
    """
    pages = read_table(spark, data_dir, "detail_pages")
    return detail_pages.latest_conditions(detail_pages.parse_conditions(pages))


def condition_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every saved search row with its absolute URL and the condition from its detail page.

    Category search results omit the condition, so it is joined from the detail pages by URL. It is
    null if the page is missing or states no condition. The CSV export contains all listing columns
    plus the two new ones.
    """
    listings_path = table_path(data_dir, "search_snapshots")
    pages = read_table(spark, data_dir, "detail_pages")
    output = f"{create_scratch_folder(spark, 'conditions')}/listings"
    enriched = detail_pages.export_enriched(spark, listings_path, pages, output)
    return enriched.select("row_id", "brand_id", "id", "url", "condition")


def search_price_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price of search listings by brand, category and condition.

    Each brand and category has four rows, ranked from best to worst condition, to match the shop
    price table. Listings with an unknown condition are excluded from the aggregates.
    """
    snapshots, pages = read_tables(spark, data_dir, "search_snapshots", "detail_pages")
    return detail_pages.asking_prices_by_condition(snapshots, pages)
