"""Parse response log files into typed records.

A log consists of a note, five labelled lines, an empty line and the response body.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from friperie.functions.file_names import parse_log_name
from friperie.functions.text import classify, strip_space
from friperie.operators.latest import keep_first
from friperie.operators.ranking import paginate
from friperie.operators.reshape import evaluate_once
from friperie.sources.loose_files import read_files

FIRST_ERROR_STATUS = 400
RATE_LIMITED_STATUS = 429

# The labels of lines 2 to 6, and the maximum body length stored in a record.
LINE_LABELS = ("URL: ", "METHOD: ", "REQ_HEADERS: ", "RESP_HEADERS: ", "STATUS: ")
MAX_BODY_CHARACTERS = 4_000

# Maps user agent keywords to platforms; the first matching rule wins.
PLATFORM_RULES = (
    (["windows nt"], "Windows"),
    (["android"], "Android"),
    (["iphone", "ipad", "ios"], "iOS"),
    (["macintosh", "mac os x"], "macOS"),
    (["linux"], "Linux"),
)
DEFAULT_PLATFORM = "Windows"
MOBILE_PLATFORMS = ("Android", "iOS")

HOST_LIST_PREFIX = "host_list_"
MAX_ENDPOINTS = 500

_BLANK_LINE = len(LINE_LABELS) + 1
_BODY = len(LINE_LABELS) + 2


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-empty file under `folder` as `file_path` and `log_text`."""
    return (
        read_files(spark, folder)
        .select("source_file", "text")
        .toDF("file_path", "log_text")
    )


def parse_log_names(files: DataFrame) -> DataFrame:
    """Parse `prefix`, `status` and `logged_at` from file names, dropping non-matching files."""
    parsed = evaluate_once(files, "_name", parse_log_name("file_path"))
    return parsed.filter(col("_name").isNotNull()).select(*files.columns, "_name.*")


def split_logs(files: DataFrame) -> DataFrame:
    """Apply `parse_log_names` and add a `lines` array whose last element is the entire body."""
    return parse_log_names(files).withColumn(
        "lines", split("log_text", "\n", _BODY + 1)
    )


def extract_labelled_line(label: str) -> Column:
    """Extract the text after `label` at its expected index in `lines`; null if it is not there."""
    line = get("lines", LINE_LABELS.index(label) + 1)
    return when(line.startswith(label), substr(line, lit(len(label) + 1)))


def header_value(label: str, header: str) -> Column:
    """Extract the first value of `header` from a labelled line, lowercased; null if missing."""
    pattern = rf"'{re.escape(header.lower())}'\s*:\s*'([^']*)'"
    return get(
        regexp_extract_all(lower(extract_labelled_line(label)), lit(pattern), 1), 0
    )


def parse_logs(files: DataFrame) -> DataFrame:
    """Parse each log into a record. Content fields are null unless the log is `complete`."""
    logs = split_logs(files)
    label_checks = (extract_labelled_line(label).isNotNull() for label in LINE_LABELS)
    has_body = get("lines", _BODY).isNotNull() & (get("lines", _BLANK_LINE) == "")
    content = {
        "note": get("lines", 0),
        "url": extract_labelled_line("URL: "),
        "method": extract_labelled_line("METHOD: "),
        "body": substring(get("lines", _BODY), 1, MAX_BODY_CHARACTERS),
    }
    return logs.withColumn(
        "complete", reduce(operator.and_, label_checks, has_body)
    ).select(
        "file_path",
        "prefix",
        "status",
        "logged_at",
        "complete",
        *(when(col("complete"), value).alias(name) for name, value in content.items()),
    )


def platform_counts(files: DataFrame) -> DataFrame:
    """Count logs by prefix, status and client platform."""
    user_agent = header_value("REQ_HEADERS: ", "user-agent")
    platform = coalesce(
        classify(user_agent, PLATFORM_RULES, DEFAULT_PLATFORM), lit("unknown")
    )
    return (
        split_logs(files)
        .withColumn("platform", platform)
        .withColumn("is_mobile", col("platform").isin(*MOBILE_PLATFORMS))
        .groupBy("prefix", "status", "platform", "is_mobile")
        .agg(count("*").alias("log_count"))
    )


def extract_endpoints(files: DataFrame, limit: int = MAX_ENDPOINTS) -> DataFrame:
    """Extract up to `limit` distinct host:port entries from logged host lists, in first-seen order.

    Blank lines, comments, malformed entries and entries with credentials are skipped. A leading
    URL scheme is stripped.
    """
    host_lists = files.filter(
        substring_index("file_path", "/", -1).startswith(HOST_LIST_PREFIX)
    )
    body = get(split("log_text", "\n\n", 2), 1)
    trimmed = transform(split(body, "\n"), strip_space)
    lines = host_lists.select("file_path", posexplode(trimmed).alias("line_no", "line"))
    entries = (
        lines.filter(~col("line").startswith("#"))
        .withColumn("endpoint", element_at(split("line", "://", 2), -1))
        .filter(col("endpoint").rlike(r"\A[^:@]*+:[^:@]*+\z"))
    )
    order_cols = ["file_path", "line_no"]
    deduplicated = keep_first(entries, ["endpoint"], order_cols, order_cols)
    ranked = paginate(
        deduplicated, order_cols, 0, limit, descending=False, name="list_rank"
    )
    return ranked.select(col("list_rank").cast("int"), "endpoint", "file_path")
