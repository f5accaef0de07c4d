"""Recovery and rate-limit analysis for failed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from friperie.catalog.items import with_items
from friperie.functions.file_names import parent_folder
from friperie.functions.times import day_of, hour_number, to_epoch
from friperie.functions.urls import query_parameter
from friperie.logs.responses import (
    FIRST_ERROR_STATUS,
    RATE_LIMITED_STATUS,
    header_value,
    extract_labelled_line,
    split_logs,
)
from friperie.operators.sequences import with_next

# Maps each page key column to its query parameter in a catalogue request and its data type.
_PAGE_PARAMETERS = {
    "brand_id": ("brand_ids", "bigint"),
    "category_id": ("catalog_ids", "bigint"),
    "page_no": ("page", "int"),
}


def match_failures_to_recoveries(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Match each failed catalogue request to the next parseable fetch of the same page.

    This is a forward as-of join. Failures and fetches are unioned into one timeline per page, which
    avoids a many-to-many join on pages with many failures and fetches.
    """
    page_keys = list(_PAGE_PARAMETERS)
    url = extract_labelled_line("URL: ")
    key_exprs = [
        query_parameter(url, parameter).try_cast(data_type).alias(name)
        for name, (parameter, data_type) in _PAGE_PARAMETERS.items()
    ]
    errors = split_logs(files).filter(col("status") >= FIRST_ERROR_STATUS)
    failures = errors.select("file_path", *key_exprs, "status", "logged_at").dropna(
        subset=page_keys
    )
    valid_pages = with_items(pages, ["id"]).filter(col("items").isNotNull())
    fetches = valid_pages.select(*page_keys, "fetched_at").distinct()

    event_time = coalesce("logged_at", "fetched_at")
    order_by = [event_time, col("fetched_at").isNotNull()]
    timeline = failures.unionByName(fetches, allowMissingColumns=True)
    timeline = with_next(
        timeline,
        page_keys,
        order_by,
        hour_number(event_time),
        "fetched_at",
        "recovered_at",
    )
    delay = (to_epoch("recovered_at") - to_epoch("logged_at")).alias("delay_seconds")
    return timeline.dropna(subset=["file_path"]).select(
        *failures.columns, "recovered_at", delay
    )


def summarize_rate_limit_pauses(files: DataFrame) -> DataFrame:
    """Summarize requested rate-limit pauses and how many were cut short, by log folder and day.

    A pause is the maximum Retry-After, in seconds, among a folder's rate-limited responses in the
    same second. It is cut short if the folder's next log precedes its end. Successful requests are
    rarely logged, so that count is a lower bound.
    """
    is_rate_limited = col("status") == RATE_LIMITED_STATUS
    retry_after = header_value("RESP_HEADERS: ", "retry-after")
    pause_seconds = when(
        is_rate_limited & retry_after.rlike(r"\A[0-9]+\z"), retry_after.try_cast("int")
    )
    per_second = (
        split_logs(files)
        .groupBy(parent_folder("file_path").alias("folder"), "logged_at")
        .agg(
            count_if(is_rate_limited).alias("limited"),
            F.max(pause_seconds).alias("pause"),
        )
    )
    day = day_of("logged_at")
    per_second = with_next(
        per_second, ["folder"], ["logged_at"], day, "logged_at", "next_at"
    )
    wait_seconds = to_epoch("next_at") - to_epoch("logged_at")
    return (
        per_second.filter(col("limited") > 0)
        .groupBy("folder", day.alias("log_date"))
        .agg(
            F.sum("limited").alias("rate_limited_count"),
            count("pause").alias("pause_count"),
            F.sum("pause").alias("pause_seconds"),
            count_if(wait_seconds < col("pause")).alias("cut_short_count"),
        )
    )
