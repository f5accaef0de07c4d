"""Parse and format the metadata encoded in collector file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from friperie.functions.expressions import ColumnOrName, column
from friperie.functions.times import from_epoch, from_stamp, to_stamp

# {prefix}_{status}_{epoch seconds}.log
_LOG_NAME = r"(?s)\A(.+)_([0-9]{3})_([0-9]{1,10})\.log\z"
# {brand}/{category}/{yyyyMMdd_HHmmss}_p{page}.json
_PAYLOAD_PATH = r"(?:\A|/)(-?[0-9]+)/(-?[0-9]+)/([0-9]{8}_[0-9]{6})_p(-?[0-9]+)\.json\z"
# {brand}_{pages collected}.csv
_CHECKPOINT_NAME = r"(?:\A|/)([0-9]+)_([0-9]+)\.csv\z"
# {brand}_{category}.json
_STATE_NAME = r"(?:\A|/)([0-9]+)_([0-9]+)\.json\z"
# {brand slug}/{yyyy-MM-dd}.csv, then {brand slug}_full[_{tag}].csv, then {brand slug}.csv
_SEARCH_PATHS = {
    "dated": r"([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z",
    "full": r"([^/]+)_full(?:_[a-z]+)?\.csv\z",
    "progress": r"([^/]+)\.csv\z",
}


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path before the last '/', or null if it contains no '/'."""
    return when(column(path).contains("/"), regexp_extract(path, r"(?s)\A(.*)/", 1))


def parse_log_name(path: ColumnOrName) -> Column:
    """Parse a log file name into a `prefix`, `status`, `logged_at` struct; null if no match."""
    file_name = substring_index(path, "/", -1)
    prefix, status, epoch = _extract_groups(file_name, _LOG_NAME, 3)
    metadata = struct(
        prefix.alias("prefix"),
        status.try_cast("int").alias("status"),
        from_epoch(epoch.try_cast("bigint")).alias("logged_at"),
    )
    return when(file_name.rlike(_LOG_NAME), metadata)


def payload_path(
    brand_id: ColumnOrName,
    category_id: ColumnOrName,
    time: ColumnOrName,
    page_no: ColumnOrName,
) -> Column:
    """Build the relative storage path for a raw catalogue response."""
    return format_string(
        "%d/%d/%s_p%d.json", brand_id, category_id, to_stamp(time), page_no
    )


def parse_payload_path(path: ColumnOrName) -> Column:
    """Extract a `brand_id`, `category_id`, `page_no`, `fetched_at` struct; null if no match."""
    brand, category, timestamp, page = _extract_groups(path, _PAYLOAD_PATH, 4)
    metadata = struct(
        brand.try_cast("bigint").alias("brand_id"),
        category.try_cast("bigint").alias("category_id"),
        page.try_cast("int").alias("page_no"),
        from_stamp(timestamp).alias("fetched_at"),
    )
    return when(column(path).rlike(_PAYLOAD_PATH), metadata)


def parse_checkpoint_name(path: ColumnOrName) -> Column:
    """Parse a CSV checkpoint name into a `brand_id`, `pages_collected` struct; null if no match."""
    brand, pages = _extract_groups(path, _CHECKPOINT_NAME, 2)
    metadata = struct(
        brand.try_cast("bigint").alias("brand_id"),
        pages.try_cast("bigint").alias("pages_collected"),
    )
    return when(column(path).rlike(_CHECKPOINT_NAME), metadata)


def parse_state_name(path: ColumnOrName) -> Column:
    """Parse a state file name into a `brand_id`, `category_id` struct; null if no match."""
    brand, category = _extract_groups(path, _STATE_NAME, 2)
    metadata = struct(
        brand.try_cast("bigint").alias("brand_id"),
        category.try_cast("bigint").alias("category_id"),
    )
    return when(column(path).rlike(_STATE_NAME), metadata)


def parse_search_path(path: ColumnOrName) -> Column:
    """Parse a search file path into a `brand_slug`, `file_kind`, `snapshot_date` struct.

    `file_kind` is 'dated' for {slug}/{date}.csv, 'full' for {slug}_full.csv and 'progress' for
    {slug}.csv. `snapshot_date` is set only for dated files.
    """
    date = (
        regexp_extract(path, _SEARCH_PATHS["dated"], 2)
        .try_cast("date")
        .alias("snapshot_date")
    )

    def parse_as_kind(kind: str, pattern: str) -> Column:
        slug = regexp_extract(path, pattern, 1).alias("brand_slug")
        metadata = struct(slug, lit(kind).alias("file_kind"), date)
        return when(column(path).rlike(pattern), metadata)

    return coalesce(
        *(parse_as_kind(kind, pattern) for kind, pattern in _SEARCH_PATHS.items())
    )


def _extract_groups(text: ColumnOrName, pattern: str, num_groups: int) -> list[Column]:
    return [regexp_extract(text, pattern, group) for group in range(1, num_groups + 1)]
