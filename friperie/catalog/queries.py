"""Catalogue jobs that run on a whole data folder. Any output is written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, explode, row_number, when

from friperie.catalog import browse, items, listings, reports, state, taxonomy
from friperie.catalog.collection import CatalogCollection, TargetedRun
from friperie.catalog.currencies import with_euro_prices
from friperie.catalog.ingest import ListingIngest
from friperie.catalog.items import FEED, SCAN
from friperie.catalog.listings import LISTING_KEY
from friperie.catalog.resume import WALK_KEY, TaxonomyWalk, last_positions
from friperie.catalog.taxonomy import ALL
from friperie.operators.reshape import describe_groups
from friperie.sources.csv_files import read_csv, write_csv
from friperie.sources.scratch import create_scratch_folder, write_and_read
from friperie.sources.tables import read_table, read_tables

_COLLECTED_COLUMNS = (
    "page_id",
    "pos",
    *SCAN,
    "category_name",
    "page_no",
    "id",
    "title",
)

SAVED_SEARCHES = {
    "dresses": browse.SavedSearch("robe", {"size_title": ["S", "M", "38"]}),
    "unused_bags": browse.SavedSearch(
        values={
            "category_name": ["Sac bandoulière", "Sac seau", "Sac besace"],
            "status": ["Neuf, étiquette attachée", "Jamais servi"],
        }
    ),
    "ecru": browse.SavedSearch("ÉCRU"),
}


def catalog_delta_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each targeted scan up to its feed's last-seen listing and update the state.

    A scan is one run's pages for a brand and category. Up to ten pages are read in order, stopping
    before a missing, unreadable or empty page, or after the page containing the last-seen id. The
    scan's first listing becomes the last-seen id for the feed's next scan. Returns one row per item
    read. Writes all item fields and the new state, and quarantines invalid pages.
    """
    pages, taxonomy_df, saved_state = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy", "feed_state"
    )
    collection = CatalogCollection(spark, create_scratch_folder(spark, "catalog-delta"))
    collection.state.upsert(saved_state)
    collected = collection.collect_pages(
        pages, taxonomy_df, TargetedRun(ALL, ALL, mode="delta")
    )
    return collected.select(*_COLLECTED_COLUMNS, "price_amount")


def catalog_full_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect up to ten pages of each requested category, ignoring the last-seen state.

    This refreshes the prices of older listings, which a delta run never reaches. A scan ends before
    its first missing, unreadable or empty page. Returns one row per item read. Writes all item
    fields and the invalid category tokens, and quarantines invalid pages; the last-seen state is
    not modified.
    """
    pages, taxonomy_df = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy"
    )
    collection = CatalogCollection(spark, create_scratch_folder(spark, "catalog-full"))
    collected = collection.collect_pages(
        pages, taxonomy_df, TargetedRun(ALL, ALL, mode="full")
    )
    return collected.select(*_COLLECTED_COLUMNS, "user_id", "price_amount")


def catalog_resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each brand's interrupted taxonomy walk and append to its saved listings.

    The walk resumes at the category of the brand's last saved row, which is collected again because
    it may be incomplete. Returns the updated checkpoint: rows with `origin` 'saved' are identified
    by row id, and 'new' rows by page and position. Rows are not deduplicated.
    """
    saved, pages, taxonomy_df = read_tables(
        spark, data_dir, "catalog_listings", "catalog_pages", "catalog_taxonomy"
    )
    walk = TaxonomyWalk(spark, create_scratch_folder(spark, "catalog-walk"))
    walk.import_saved(saved, taxonomy_df)
    return walk.resume(pages, taxonomy_df).select(
        when(col("page_id").isNull(), "saved").otherwise("new").alias("origin"),
        coalesce("page_id", "row_id").alias("source_id"),
        "pos",
        *FEED,
        "category_name",
        "id",
        "title",
    )


def catalog_walk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each walk over the flat taxonomy to CSV in traversal order and read it back.

    A walk is one run for a brand, and its `export_name` combines the brand and the number of pages
    read. The files contain all 34 item fields plus the category id and name. Returns one row per
    item, with its 0-based `row_no` in the export. Text is preserved, except that empty strings are
    read back as null.
    """
    pages, taxonomy_df = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy"
    )
    walk = TaxonomyWalk(spark, create_scratch_folder(spark, "catalog-walk"))
    column_types = dict(walk.resume(pages, taxonomy_df).dtypes)
    walk.export(taxonomy_df)
    output_columns = """
        category_id category_name id title price_amount price_currency total_item_price_amount
        view_count status user_id user_business photo_url item_box_accessibility_label search_score
    """
    # A walk has at most ten pages per category, so it fits in a single window partition.
    row_no = row_number().over(Window.partitionBy(*WALK_KEY).orderBy("file_order")) - 1
    return walk.exports.read().select(
        *WALK_KEY,
        row_no.cast("bigint").alias("row_no"),
        "export_name",
        *(col(name).cast(column_types[name]) for name in output_columns.split()),
    )


def listing_prices_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observed price to euros using the exchange rate as of its date.

    Uses the currency's latest valid rate on or before that date, however old, and never a later
    one. This makes prices comparable across currencies. `price_eur` is null if there is no rate.
    """
    converted = with_euro_prices(
        *read_tables(spark, data_dir, "catalog_listings", "exchange_rates")
    )
    listing_columns = ["row_id", "id", "price_amount", "price_currency"]
    return converted.select(*listing_columns, "rate_date", "eur_per_unit", "price_eur")


def catalog_ingest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items from all fetched pages into the saved listings.

    Returns one current row per brand, category and listing id, read back from the stored table.
    Page items take precedence over saved rows; otherwise the latest observation is kept, so the
    merge is idempotent. Unreadable pages, unknown categories and rows without an id are
    quarantined.
    """
    pages, taxonomy_df, saved = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy", "catalog_listings"
    )
    merged = ListingIngest(spark, create_scratch_folder(spark, "catalog-merge")).merge(
        pages, taxonomy_df, saved
    )
    detail_columns = ["category_name", "title", "status", "user_id", "price_amount"]
    return merged.select(*LISTING_KEY, "origin", "seen_at", *detail_columns)


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items of every readable page into the 34 typed listing columns.

    Returns one row per page and 0-based `pos`, including duplicates. Nested fields are named
    parent_child. Amounts, counts and sizes are cast to double from numbers or decimal strings; a
    missing or malformed value becomes null without affecting the item's other fields.
    """
    return items.flatten_items(
        read_table(spark, data_dir, "catalog_pages"), ["page_id"]
    )


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the converted, missing and unparseable values of each numeric item field by brand.

    Flattening silently turns strings such as '1,000' into null. This report exposes that data
    loss, with eight rows per brand and the range of the successfully converted values.
    """
    return items.audit_numbers(read_table(spark, data_dir, "catalog_pages"))


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each saved row's category name and flag whether the category is known.

    If the taxonomy has duplicate ids, the name comes from the first row to avoid join fan-out.
    `label_categories` also has a strict mode that fails on an unknown id.
    """
    saved, taxonomy_df = read_tables(
        spark, data_dir, "catalog_listings", "catalog_taxonomy"
    )
    labelled = taxonomy.label_categories(saved, taxonomy_df)
    return labelled.select("row_id", "id", "category_id", "category_name", "known")


def category_argument_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's category argument into ids and write invalid tokens separately.

    A comma-separated list keeps its input order, with '221.0' parsed as 221. 'all' expands to every
    taxonomy id in ascending order. Returns one row per run, argument and 0-based `pos`.
    """
    pages, taxonomy_df = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy"
    )
    output_dir = create_scratch_folder(spark, "category-arguments")
    write_csv(taxonomy.invalid_tokens(pages), f"{output_dir}/invalid_tokens")
    return taxonomy.expand_arguments(pages, taxonomy_df)


def catalog_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category in which each brand's collection stopped.

    Returns one row per brand, based on its last appended row. The brand's row count in that
    category, divided by the page size, estimates how many pages were completed.
    """
    return last_positions(
        *read_tables(spark, data_dir, "catalog_listings", "catalog_taxonomy")
    )


def feed_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each feed's last-seen listing from its latest first page and return the new state.

    The first item on page 1 of a feed's latest targeted run becomes its last-seen id. `action` is
    'inserted', 'updated', or 'kept' if the feed has no such page. The stored state is updated
    atomically.
    """
    saved_state, pages = read_tables(spark, data_dir, "feed_state", "catalog_pages")
    state_table = state.state_table(spark, create_scratch_folder(spark, "feed-state"))
    state_table.upsert(saved_state)
    return state.update_state(state_table, pages)


def catalog_delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the items in each scan that precede its feed's saved last-seen listing.

    Unlike delta collection, which keeps whole pages, this applies a row-level cutoff and skips
    invalid pages instead of stopping. A scan that lacks the last-seen id returns all its items with
    `reached` false, indicating that listings may have been missed.
    """
    return state.unseen_items(
        *read_tables(spark, data_dir, "catalog_pages", "feed_state")
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories processed and the pages and items collected by each run.

    Returns one row per run and brand. Only the latest fetch of a page counts, and only if it has
    items. A difference between `items_collected` and `distinct_items` indicates listings that moved
    between pages during the run.
    """
    pages, taxonomy_df = read_tables(
        spark, data_dir, "catalog_pages", "catalog_taxonomy"
    )
    return reports.summarize_runs(pages, taxonomy_df)


def category_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's collection status and item count for every taxonomy row.

    Returns one row per taxonomy row for each brand with saved listings, so categories without
    listings appear with a count of 0.
    """
    saved, taxonomy_df = read_tables(
        spark, data_dir, "catalog_listings", "catalog_taxonomy"
    )
    return reports.category_outcomes(saved, taxonomy_df)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and count of price, favourites and views by feed and currency.

    Uses each listing's latest observation, and only if it has a currency. The columns are named
    `{field}_{statistic}`; null and NaN values are excluded from all four statistics.
    """
    keys = [*FEED, "price_currency"]
    measures = ["price_amount", "favourite_count", "view_count"]
    saved = read_table(spark, data_dir, "catalog_listings")
    current = listings.current_listings(saved, keys + measures).dropna(
        subset=["price_currency"]
    )
    return describe_groups(current, keys, measures, ["min", "max", "mean", "count"])


def attribute_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current listings that match each of `SAVED_SEARCHES`.

    A search combines a case-insensitive substring match on the title with lists of allowed values.
    Returns one row per search and listing. Use `browse.run_searches` for custom searches.
    """
    saved, taxonomy_df = read_tables(
        spark, data_dir, "catalog_listings", "catalog_taxonomy"
    )
    output_columns = ["brand_id", "title", "size_title", "status", "price_amount"]
    return browse.run_searches(saved, taxonomy_df, SAVED_SEARCHES, output_columns)


def relevance_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of all current listings, sorted by descending relevance.

    Listings without a score sort last, and ties sort newest first. Use `browse.listing_page` for
    other page numbers, page sizes and sort orders.
    """
    saved = read_table(spark, data_dir, "catalog_listings")
    return browse.listing_page(saved, ["brand_id", "title", "search_score"], page_no=2)


def newest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest ten pages of listings for each brand and category.

    This is the part of each feed that a run could still reach. Each listing appears once per feed,
    using its latest observation, with a 1-based rank and page. A higher id means a newer listing.
    """
    saved = read_table(spark, data_dir, "catalog_listings")
    return browse.newest_listings(saved, ["title", "price_amount"])


def comparable_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a query string for each listing that searches its feed by its title.

    Returns one row per listing, using its latest observation. The title is percent-encoded
    verbatim, so decoding restores it exactly.
    """
    saved = read_table(spark, data_dir, "catalog_listings")
    current = listings.current_listings(saved, [*FEED, "collected_at", "title"])
    query_params = {"currency": "EUR", "disable_search_saving": "false"}
    query = browse.build_catalog_query(
        col("collected_at"), col("title"), **query_params
    )
    return current.select("id", query.alias("query_string"))


def checkpoint_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved rows to a CSV checkpoint and read them back.

    Listings are exported as CSV for spreadsheets and scripts. Quotes, line breaks, surrounding
    spaces, long ids and microseconds are preserved; only empty strings are read back as null.
    """
    saved = read_table(spark, data_dir, "catalog_listings")
    path = write_csv(
        saved, f"{create_scratch_folder(spark, 'csv-checkpoint')}/listings"
    )
    listing_columns = [
        "title",
        "price_amount",
        "price_currency",
        "is_visible",
        "view_count",
    ]
    detail_columns = ["size_title", "status", "user_login"]
    loaded = read_csv(spark, path, saved.schema)
    return loaded.select(
        "row_id", *FEED, "collected_at", "id", *listing_columns, *detail_columns
    )


def listing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per listing and category, with observation times and counts.

    Checkpoints are append-only and gain a row each time a listing is collected. The latest
    observation is kept, even if an older one was appended after it. The compacted table is written
    with all its columns, and rows without an id are quarantined.
    """
    saved = read_table(spark, data_dir, "catalog_listings")
    compacted = listings.compact_listings(
        saved, create_scratch_folder(spark, "compaction")
    )
    stats_columns = ["first_seen_at", "last_seen_at", "row_count", "sighting_count"]
    return compacted.select(
        *LISTING_KEY, "row_id", "title", "price_amount", "status", *stats_columns
    )


def listing_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality violations of each quarantined row.

    The rules are 'no_id', 'no_title', 'bad_price', 'total_mismatch' (the total is not price plus
    fee), 'unknown_category' and 'repeat' (a duplicate of a previously appended observation). Clean
    and failing rows are written to separate partitions, and every row is in exactly one of them.
    """
    saved, taxonomy_df = read_tables(
        spark, data_dir, "catalog_listings", "catalog_taxonomy"
    )
    audited = listings.audit_listings(
        saved, taxonomy_df, f"{create_scratch_folder(spark, 'audit')}/listings"
    )
    quarantined = audited.filter(col("verdict") == "quarantine")
    return quarantined.select("row_id", explode("rules").alias("rule"), "brand_id")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price history as validity periods (SCD Type 2).

    A new `version` begins whenever the amount or currency differs from the previous observation.
    Periods are contiguous, and the last one has a null `valid_to`. The history is written as a
    table.
    """
    history = listings.price_history(read_table(spark, data_dir, "catalog_listings"))
    return write_and_read(
        history, f"{create_scratch_folder(spark, 'price-history')}/history"
    )


def catalog_scan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages of each catalogue scan can be read and why it stops.

    Returns one row per run, brand and category. An 'unreadable' outcome, or any unread items after
    a missing page, indicates a scan in which refetching one page would recover more listings.
    """
    return reports.scan_outcomes(read_table(spark, data_dir, "catalog_pages"))
