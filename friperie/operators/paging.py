"""Determine which landed pages of a paginated scan to process.

A scan reads its pages in order. It stops before a page that is missing or unusable, and after
a page that is marked as final.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
)

from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest

MAX_BROADCAST_SCANS = 200_000


def latest_fetches(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest fetch of each page of each scan, with the number of `attempts`."""
    return keep_latest(pages, [*keys, "page_no"], ["page_id"], attempts=count("*"))


def select_scan_pages(
    pages: DataFrame,
    scans: DataFrame,
    keys: Sequence[str],
    page_numbers: range,
    *columns: str,
) -> DataFrame:
    """Return the latest fetch of each of `page_numbers` for the `scans`, partitioned by scan.

    Each row has the scan's columns, a `scan` struct of its `keys`, `page_no`, `page_id`, `attempts`
    and the page's `columns`. A scan with none of those pages gets one row with null page columns.

    Partial aggregation keeps one fetch per page in each input task, so repeatedly fetched scans do
    not cause skew. The pages are shuffled once, and a window over `scan` needs no further shuffle.
    """

    def get_latest_fetch(page_no: int) -> Column:
        is_page = col("page_no") == page_no
        fetch = max_by(
            struct("page_no", "page_id", *columns), when(is_page, col("page_id"))
        )
        return fetch.withField("attempts", count_if(is_page))

    scan_key = struct(*keys).alias("scan")
    fetches = array_compact(array(*map(get_latest_fetch, page_numbers))).alias(
        "_fetches"
    )
    scan_fetches = (
        pages.groupBy(scan_key).agg(fetches).join(scans.select(scan_key, "*"), "scan")
    )
    return scan_fetches.select("*", inline_outer("_fetches")).drop("_fetches")


def find_unprocessed_scans(
    pages: DataFrame,
    processed_pages: DataFrame,
    keys: Sequence[str],
    page_numbers: range,
) -> DataFrame:
    """Return the scans with a page whose latest fetch is not in `processed_pages`."""
    pages_in_range = pages.filter(
        col("page_no").between(page_numbers[0], page_numbers[-1])
    )
    fetches = pages_in_range.groupBy(*keys, "page_no").agg(
        F.max("page_id").alias("page_id")
    )
    return (
        fetches.join(processed_pages, "page_id", "left_anti").select(*keys).distinct()
    )


def prune_pages_to_scans(
    pages: DataFrame, scans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune pages that cannot belong to the staged `scans`, using data skipping where possible.

    Pages land in id order, so files that precede the first matching page are skipped. The rest are
    filtered with a broadcast semi join if the match count is within `MAX_BROADCAST_SCANS`.
    """
    matched_pages = join_lookup(pages, scans, keys, "left_semi", nulls_match=True)
    min_page_id, match_count = matched_pages.agg(F.min("page_id"), count("*")).first()
    pages = pages.filter(col("page_id") >= lit(min_page_id).cast("bigint"))
    if match_count > MAX_BROADCAST_SCANS:
        return pages
    return join_lookup(
        pages, broadcast(scans.select(*keys)), keys, "left_semi", nulls_match=True
    )


def mark_read_pages(
    pages: DataFrame,
    keys: Sequence[str],
    usable: Column,
    final: Column,
    first_page: Column | int,
    max_pages: int | None = None,
) -> DataFrame:
    """Add `is_read` to a table with at most one row per scan and `page_no`.

    With `max_pages`, pages outside the limit are dropped, so each scan is small enough for a
    window. Without it, scans are unbounded and their lengths are computed by aggregation.
    """
    usable = usable.eqNullSafe(True)
    final = final.eqNullSafe(True)
    index = col("page_no").cast("bigint") - first_page
    if max_pages is None:
        lengths = _scan_lengths(pages, keys, index, usable, final)
        pages = join_lookup(pages, lengths, keys, nulls_match=True)
        is_read = (index >= 0) & (index < col("_length"))
        return pages.withColumn("is_read", is_read).drop("_length")
    scan_window = Window.partitionBy(*keys).orderBy("page_no")
    preceding_window = scan_window.rowsBetween(Window.unboundedPreceding, -1)
    is_read = usable & (
        count(when(usable & ~final, True)).over(preceding_window) == index
    )
    return pages.filter(index.between(0, max_pages - 1)).withColumn("is_read", is_read)


def _scan_lengths(
    pages: DataFrame, keys: Sequence[str], index: Column, usable: Column, final: Column
) -> DataFrame:
    """Return each scan's length: the first index that has no usable page or follows a final page.

    Each page emits markers for its own index, the next index and index 0, which detects gaps
    without generating the full range of page numbers.
    """

    def mark(pos: Column, is_usable: Column, follows_final: Column) -> Column:
        return struct(
            pos.alias("place"), is_usable.alias("filled"), follows_final.alias("closed")
        )

    false = lit(False)
    markers = array(
        mark(index, usable, false),
        mark(index + 1, false, final & (index >= 0)),
        mark(lit(0), false, false),
    )
    return (
        pages.select(*keys, inline(markers))
        .filter(col("place") >= 0)
        .groupBy(*keys, "place")
        .agg((bool_or("closed") | ~bool_or("filled")).alias("stops"))
        .filter("stops")
        .groupBy(*keys)
        .agg(F.min("place").alias("_length"))
    )
