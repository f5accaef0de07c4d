"""Saved listing observations: latest records, compaction, quality rules and price history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    when,
)

from friperie.catalog.items import FEED
from friperie.catalog.taxonomy import label_categories
from friperie.functions.numbers import is_finite, is_valid_price
from friperie.functions.text import or_empty
from friperie.functions.times import hour_number
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.sequences import build_validity_periods
from friperie.sources.scratch import run_concurrently, write_and_read

LISTING_KEY = (*FEED, "id")
# Rows may arrive late, so order by collection time and use row_id only as a tiebreaker.
SIGHTING_ORDER = ("collected_at", "row_id")
TOTAL_TOLERANCE = 0.005


def current_listings(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the latest observation of each listing id."""
    return keep_latest(
        observations.filter(col("id").isNotNull()), ["id"], SIGHTING_ORDER, columns
    )


def has_euro_price() -> Column:
    """Return whether a row has a valid price in euros."""
    return (col("price_currency") == "EUR") & is_valid_price("price_amount")


def priced_listings(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return current listings with a valid euro price, including `price_amount` and `columns`."""
    current = current_listings(
        observations, [*columns, "price_amount", "price_currency"]
    )
    return current.filter(has_euro_price()).drop("price_currency")


def compact_listings(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest row for each listing and category, and quarantine rows without an id."""
    has_id = col("id").isNotNull()
    with_id = observations.filter(has_id)
    observation_stats = with_id.groupBy(*LISTING_KEY).agg(
        F.min("collected_at").alias("first_seen_at"),
        F.max("collected_at").alias("last_seen_at"),
        count("*").alias("row_count"),
        count_distinct("collected_at").alias("sighting_count"),
    )
    current = keep_latest(with_id, LISTING_KEY, SIGHTING_ORDER).join(
        observation_stats, list(LISTING_KEY)
    )
    compacted, _ = run_concurrently(
        observations.sparkSession,
        lambda: write_and_read(current, f"{output_dir}/listings"),
        lambda: observations.filter(~has_id).write.parquet(f"{output_dir}/quarantine"),
    )
    return compacted


def with_rule_violations(observations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add a `rules` column listing the data quality rules that each row violates."""
    observation_key = [*LISTING_KEY, "collected_at"]
    duplicates = (
        observations.groupBy(*observation_key)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    amount_columns = ["price_amount", "service_fee_amount", "total_item_price_amount"]
    price, fee, total = map(col, amount_columns)
    all_finite = is_finite(price) & is_finite(fee) & is_finite(total)
    violations = {
        "no_id": col("id").isNull(),
        "no_title": ~or_empty("title").rlike(r"[^ \t\r\n]"),
        "bad_price": price.isNull() | ~is_valid_price(price),
        "total_mismatch": all_finite & (F.abs(total - (price + fee)) > TOTAL_TOLERANCE),
        "unknown_category": ~col("known"),
        "repeat": col("row_id") > col("first_row_id"),
    }
    rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    enriched = join_lookup(
        label_categories(observations, taxonomy), duplicates, observation_key
    )
    return enriched.select(*observations.columns, rules.alias("rules"))


def audit_listings(
    observations: DataFrame, taxonomy: DataFrame, output_dir: str
) -> DataFrame:
    """Split rows into `verdict=clean` and `verdict=quarantine` under `output`, and return both.

    One write fills both folders, so every row lands in exactly one of them.
    """
    verdict = when(array_size("rules") == 0, "clean").otherwise("quarantine")
    audited = with_rule_violations(observations, taxonomy).withColumn(
        "verdict", verdict
    )
    return write_and_read(audited, output_dir, partition_by=["verdict"])


def price_history(observations: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history; reverting to an old price adds a version."""
    price_columns = ["price_amount", "price_currency"]
    priced = observations.filter(col("id").isNotNull() & is_finite("price_amount"))
    hour = hour_number("collected_at")
    return build_validity_periods(
        priced, "id", SIGHTING_ORDER, hour, price_columns
    ).select(
        "id",
        col("version").cast("int"),
        *price_columns,
        "valid_from",
        "valid_to",
        col("row_count").alias("sighting_count"),
    )
