"""Response log reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from friperie.logs import failures, responses
from friperie.sources.tables import read_table, read_tables


def response_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response log into a typed record.

    Prefix, status and timestamp come from the file name; files with non-matching names are skipped.
    A `complete` log also includes its note, URL, method and body, truncated to the log format's
    limit of 4,000 characters.
    """
    return responses.parse_logs(read_table(spark, data_dir, "response_logs"))


def client_platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged responses by prefix, status and client platform.

    The platform is derived from the request's user agent using `responses.PLATFORM_RULES`, and is
    'unknown' if the user agent is missing.
    """
    return responses.platform_counts(read_table(spark, data_dir, "response_logs"))


def endpoint_list_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 distinct, well-formed endpoints from the logged host lists.

    Endpoints are host:port lines, ranked by the file and line of their first occurrence. Comments,
    blank lines and entries with credentials are dropped, and leading URL schemes are stripped.
    """
    return responses.extract_endpoints(read_table(spark, data_dir, "response_logs"))


def failed_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed catalogue request with the time of its page's next parseable fetch.

    One row per error log whose URL specifies a brand, a category and a page. A null
    `recovered_at` means the page has not been recovered yet.
    """
    return failures.match_failures_to_recoveries(
        *read_tables(spark, data_dir, "response_logs", "catalog_pages")
    )


def rate_limit_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collector's daily rate-limit pauses and how many it cut short.

    Shows whether collectors honour Retry-After. One row per log folder and day with at least one
    rate-limited response.
    """
    return failures.summarize_rate_limit_pauses(
        read_table(spark, data_dir, "response_logs")
    )
