"""Schemas and readers for the input tables.

Each table is stored in the data folder as `<name>.parquet`, either one file or a folder of files.
Timestamps are timezone-naive UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from friperie.functions.payloads import allow_duplicate_keys
from friperie.sources import files

SCHEMAS = {
    "brands": "brand_id bigint, brand_name string, catalog_link string, shop_domain string",
    "catalog_taxonomy": "ord bigint, category_id bigint, category_name string",
    "catalog_pages": """
        page_id bigint, run_id bigint, brand_id bigint, category_id bigint, page_no int,
        fetched_at timestamp_ntz, cats_arg string, payload string""",
    "catalog_listings": """
        row_id bigint, brand_id bigint, category_id bigint, collected_at timestamp_ntz,
        id bigint, title string, price_amount double, price_currency string,
        service_fee_amount double, total_item_price_amount double, is_visible boolean,
        promoted boolean, favourite_count bigint, view_count bigint, size_title string,
        status string, user_id bigint, user_login string, user_business boolean,
        photo_id bigint, photo_dominant_color string, search_score double""",
    "feed_state": """
        brand_id bigint, category_id bigint, last_seen_item_id bigint, updated_at timestamp_ntz""",
    "search_taxonomy": """
        ord bigint, taxonomy string, universe string, universe_id bigint, parent_cat string,
        parent_cat_id bigint, category string, category_id string, sub_category string,
        sub_category_id bigint""",
    "search_pages": """
        page_id bigint, run_id bigint, brand_id bigint, universe_id bigint, parent_cat_id bigint,
        category_id string, sub_category_id bigint, page_no int, fetched_at timestamp_ntz,
        payload string""",
    "search_snapshots": """
        row_id bigint, brand_id bigint, file_kind string, snapshot_date date, universe string,
        parent_cat string, category string, sub_category string, id bigint, name string,
        description string, link string, price_cents bigint, sold boolean, likes bigint,
        seller_id bigint, country string, color string, size_label string, model_name string,
        direct_shipping boolean, created_at timestamp_ntz""",
    "detail_pages": "url string, fetched_at timestamp_ntz, html string",
    "shop_pages": """
        page_id bigint, run_id bigint, brand_name string, page_no int, page_limit int,
        fetched_at timestamp_ntz, http_status int, payload string""",
    "article_prices": """
        id bigint, price_resale bigint, price_origin bigint, price_offer bigint, state string""",
    "response_logs": "file_path string, log_text string",
    "exchange_rates": "rate_id bigint, currency string, rate_date date, eur_per_unit double",
}
SCHEMAS["shop_history_pages"] = SCHEMAS["shop_pages"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    allow_duplicate_keys(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    allow_duplicate_keys(spark)
    path = table_path(data_dir, name)
    # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
    is_file = files.get_file_size(spark, path) is not None
    source_path = files.glob_escape(path[:-1]) + f"[{path[-1]}]" if is_file else path
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_path)
