"""Pagination and page validation for search requests.

A request is one run's query for a brand, optionally filtered by taxonomy ids. Its page 0 reports
the total result count (`announced`) in the brand facet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from friperie.functions.numbers import ceil_div
from friperie.functions.payloads import integer_value, parse_payload, build_struct_type
from friperie.operators.paging import latest_fetches
from friperie.operators.reshape import evaluate_once
from friperie.search.taxonomy import LEVEL_IDS

PAGE_SIZE = 60
# The marketplace's pagination limits for category requests and whole-brand requests.
MAX_PAGES = 19
MAX_BRAND_PAGES = 15
REQUEST_KEY = ("run_id", "brand_id", *LEVEL_IDS)
PAGE_NUMBERS = range(MAX_PAGES)


def is_whole_brand() -> Column:
    """Return whether a request covers an entire brand, with no category filter."""
    return col("universe_id").isNull()


def parse_pages(pages: DataFrame, item_schema: str = "struct<id:bigint>") -> DataFrame:
    """Parse each payload into `body` using `item_schema`, and add `ids` and `announced`."""
    field_types = {
        "items": f"array<{item_schema}>",
        "facets.fields.brand": "array<struct<count:variant>>",
    }
    parsed_pages = evaluate_once(
        pages, "body", parse_payload("payload", build_struct_type(field_types))
    )
    result_count = integer_value(get("body.facets.fields.brand", 0)["count"])
    return parsed_pages.withColumns(
        {
            "ids": col("body.items.id"),
            "announced": when(col("page_no") == 0, result_count),
        }
    )


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Return one metadata row, without the payload, for the latest fetch of each page.

    `ids` holds the page's item ids, and is null unless the page is valid JSON with an items array.
    `announced` is the result count reported on page 0.
    """
    page_metadata = parse_pages(pages).select(
        *REQUEST_KEY, "page_no", "page_id", "fetched_at", "ids", "announced"
    )
    return latest_fetches(page_metadata, REQUEST_KEY)


def total_pages() -> Column:
    """Return the number of pages needed for the `announced` result count."""
    return ceil_div("announced", PAGE_SIZE)


def needs_split() -> Column:
    """Return whether a whole-brand request exceeds the page limit and must be split by category."""
    return is_whole_brand() & (total_pages() > MAX_BRAND_PAGES)


def planned_page_count() -> Column:
    """Return the number of pages to ingest for a request, which is always at least one."""
    clamped_count = least(greatest(total_pages(), lit(1)), lit(MAX_PAGES))
    return when(needs_split(), 1).otherwise(clamped_count).cast("int")


def pending_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the planned pages that are 'absent' or 'failed', with their `attempts` so far."""
    is_valid = col("ids").isNotNull()
    status_entry = struct("page_no", struct(is_valid.alias("good"), "attempts"))
    planned_pages = (
        page_metadata.groupBy(*REQUEST_KEY)
        .agg(
            F.max(when(is_valid, col("announced"))).alias("announced"),
            # One entry per page within the limit, so the map size is bounded by MAX_PAGES.
            map_from_entries(
                collect_list(
                    when(col("page_no").between(0, MAX_PAGES - 1), status_entry)
                )
            ).alias("landed"),
        )
        .withColumn("page_no", explode(sequence(lit(0), planned_page_count() - 1)))
    )
    page_status = col("landed")[col("page_no")]
    return planned_pages.filter(page_status.isNull() | ~page_status["good"]).select(
        *REQUEST_KEY,
        "page_no",
        when(page_status.isNull(), "absent").otherwise("failed").alias("reason"),
        coalesce(page_status["attempts"], lit(0)).alias("attempts"),
    )


def coverage(page_metadata: DataFrame) -> DataFrame:
    """Compare each request's reported count with its items on valid pages and past the page limit."""
    is_valid = col("ids").isNotNull().alias("good")
    items = page_metadata.select(*REQUEST_KEY, "announced", is_valid, "ids").select(
        *REQUEST_KEY, "announced", "good", posexplode_outer("ids").alias("pos", "id")
    )
    result_count = col("announced")
    reachable_count = least(result_count, lit(MAX_PAGES * PAGE_SIZE))
    return (
        items.groupBy(*REQUEST_KEY)
        .agg(
            F.max(result_count).alias("announced"),
            count_if(col("good") & (coalesce("pos", lit(0)) == 0)).alias("good_pages"),
            count("pos").alias("item_count"),
            count_distinct("id").alias("distinct_items"),
        )
        .withColumn(
            "coverage", when(result_count > 0, col("distinct_items") / result_count)
        )
        .withColumn("beyond_limit", result_count - reachable_count)
    )
