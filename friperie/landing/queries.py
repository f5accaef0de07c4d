"""Landing jobs that process a whole data directory and write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from friperie.landing.archive import PayloadArchive
from friperie.landing.validation import validate_pages
from friperie.sources.scratch import create_scratch_folder
from friperie.sources.tables import read_table, read_tables


def raw_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw catalog responses and return a manifest with checksums.

    Raw responses are retained so that any downstream job can be rerun from them. Each non-null
    payload is keyed by brand, category, fetch time (to the second) and page number; for duplicate
    keys, the most recently ingested payload is kept. Returns one row per archived path, with the
    request metadata parsed from that path.
    """
    archive = PayloadArchive(spark, create_scratch_folder(spark, "payload-archive"))
    archive.add(read_table(spark, data_dir, "catalog_pages"))
    manifest_cols = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_sha256": sha2("payload", 256),
    }
    return archive.read().withColumns(manifest_cols).drop("payload")


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ingested catalog and search response.

    Returns one row per fetch. The verdict is 'ok' if the response has items, 'empty' if its item
    list is empty, 'no_items' for JSON with a different schema, 'corrupt' for malformed JSON, and
    'missing' for a null or empty payload. The last three are quarantined in full so that they can
    be inspected and refetched.
    """
    catalog, search = read_tables(spark, data_dir, "catalog_pages", "search_pages")
    output_path = f"{create_scratch_folder(spark, 'validation')}/pages"
    validated = validate_pages({"catalog": catalog, "search": search}, output_path)
    return validated.select(
        "market", "page_id", "brand_id", "verdict", "item_count", "preview"
    )
