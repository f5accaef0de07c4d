"""Extract item conditions from detail pages and join them to search listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, lower, transform, when

from friperie.conditions.scale import mean_by_condition, normalize_condition
from friperie.functions.markup import inner_text, extract_list_items, may_contain_letter
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.search.snapshots import (
    SEARCH_HOST,
    current_listings,
    listing_url,
    mark_current,
)
from friperie.sources.csv_files import read_csv, write_csv
from friperie.sources.scratch import materialize
from friperie.sources.stored import KeyedTable, read_stored

# CSS class of the product detail entries, and the keyword that identifies the condition entry.
ENTRY_CLASS = "product-description-list_descriptionList__listItem__lTdIL"
CONDITION_WORD = "état"


def parse_conditions(pages: DataFrame) -> DataFrame:
    """Parse each page into `entry_count` and `condition`, dropping the HTML before any shuffle.

    Failed fetches are null except for `url`, so they never rank above a successful fetch.
    """
    fetched_at = when(col("html").isNotNull(), col("fetched_at")).alias("fetched_at")
    parsed = pages.select(
        "url", fetched_at, extract_list_items("html", ENTRY_CLASS).alias("entries")
    )
    candidates = F.filter(
        "entries", lambda entry: may_contain_letter(entry, CONDITION_WORD[0])
    )
    texts = transform(candidates, lambda entry: lower(inner_text(entry)))
    condition_text = get(F.filter(texts, lambda text: text.contains(CONDITION_WORD)), 0)
    return parsed.select(
        "url",
        "fetched_at",
        array_size("entries").alias("entry_count"),
        normalize_condition(condition_text).alias("condition"),
    )


def latest_conditions(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest row per URL from the output of `parse_conditions`."""
    return keep_latest(parsed_pages, ["url"], ["fetched_at"])


def with_conditions(
    listings: DataFrame, pages: DataFrame, host: str = SEARCH_HOST
) -> DataFrame:
    """Add each listing's absolute `url` and the `condition` from the latest page for that URL."""
    return _join_conditions(listings, _stated_conditions(pages), host)


def export_enriched(
    spark: SparkSession,
    listings_path: str,
    pages: DataFrame,
    output: str,
    host: str = SEARCH_HOST,
) -> DataFrame:
    """Write the listings saved at `listings_path` as CSV, with `url` and `condition` added.

    Paths ending in '.csv' are read as CSV, and others as a stored table or plain Parquet. The
    listings must have a `link` column. All input columns are preserved.
    """
    is_csv = listings_path.rstrip("/").endswith(".csv")
    listings = (
        read_csv(spark, listings_path) if is_csv else read_stored(spark, listings_path)
    )
    enriched = _join_conditions(
        listings, materialize(_stated_conditions(pages), "conditions"), host
    )
    write_csv(enriched, output)
    return enriched


def store_enriched(
    listings: DataFrame, pages: DataFrame, output: str, host: str = SEARCH_HOST
) -> DataFrame:
    """Overwrite the table at `output` with the listings plus `url`, `condition` and `is_current`.

    Searches can read this table directly to filter and facet by condition.
    """
    table = KeyedTable(
        listings.sparkSession, output, ["brand_id"], cluster_by=["brand_id"]
    )
    table.replace(with_conditions(mark_current(listings), pages, host))
    return table.read()


def asking_prices_by_condition(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the mean asking price of current listings by brand, category and condition."""
    keys = ["brand_id", "category"]
    cents = col("price_cents")
    listings = current_listings(snapshots, [*keys, "link", "price_cents"])
    enriched = with_conditions(listings.filter(col("category").isNotNull()), pages)
    stats = mean_by_condition(
        enriched, keys, {"price": (cents, cents.isNotNull().cast("int"))}
    )
    mean_price = col("price_mean").alias("mean_price_eur")
    return stats.select(*keys, "condition", "condition_rank", "price_count", mean_price)


def _stated_conditions(pages: DataFrame) -> DataFrame:
    return latest_conditions(parse_conditions(pages)).select("url", "condition")


def _join_conditions(
    listings: DataFrame, conditions: DataFrame, host: str
) -> DataFrame:
    return join_lookup(
        listings.withColumn("url", listing_url(host)), conditions, ["url"]
    )
