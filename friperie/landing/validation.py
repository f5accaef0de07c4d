"""Validate responses and quarantine those that must be refetched."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, substring, when

from friperie.functions.payloads import UNREADABLE_VERDICTS, page_verdict, parse_payload
from friperie.operators.reshape import evaluate_once, union_by_name
from friperie.sources.scratch import write_and_read

PREVIEW_CHARACTERS = 200


def with_page_verdicts(pages: DataFrame) -> DataFrame:
    """Add `item_count` and `verdict` columns, plus a payload `preview` for malformed pages."""
    items = parse_payload("payload", "struct<items:array<struct<id:string>>>")["items"]
    with_counts = evaluate_once(pages, "item_count", array_size(items))
    validated = with_counts.withColumn("verdict", page_verdict("payload", "item_count"))
    is_malformed = col("verdict").isin("corrupt", "no_items")
    preview = when(is_malformed, substring("payload", 1, PREVIEW_CHARACTERS))
    return validated.withColumn("preview", preview)


def validate_pages(
    pages_by_market: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Validate the pages of the given markets in one pass, then write and return the results.

    Invalid pages are written in full to the `destination=quarantine` partition of `output_path`.
    Valid pages are written to `destination=accepted` without their payload.
    """
    # Category IDs are numeric in one market and strings in the other.
    category_id = col("category_id").cast("string")
    market_dfs = (
        pages.withColumns({"market": lit(market), "category_id": category_id})
        for market, pages in pages_by_market.items()
    )
    is_invalid = col("verdict").isin(*UNREADABLE_VERDICTS)
    routed = with_page_verdicts(union_by_name(*market_dfs)).withColumns(
        {
            "payload": when(is_invalid, col("payload")),
            "destination": when(is_invalid, "quarantine").otherwise("accepted"),
        }
    )
    return write_and_read(routed, output_path, partition_by=["destination"])
