"""Search marketplace jobs that run over a data directory. Any writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, size, when

from friperie.conditions.detail_pages import store_enriched
from friperie.operators.facets import numeric_stats, range_counts, value_counts
from friperie.operators.filters import apply_filter_table
from friperie.operators.open_schema import to_wide_format
from friperie.operators.reshape import quoted
from friperie.search import browse, items, requests, snapshots
from friperie.search.collection import CategoryCollection, collect_brands
from friperie.search.item_facets import item_facets
from friperie.search.resume import SearchRestart
from friperie.search.taxonomy import LEVELS, choose_taxonomy, label_requests
from friperie.sources.scratch import checkpoint, create_scratch_folder, write_and_read
from friperie.sources.tables import read_table, read_tables

WOMENS_CLOTHES_AND_BAGS = browse.SearchRequest(
    filters={
        "universe": ["Femme"],
        "parent_cat": ["Vêtements", "Sacs"],
        "sold": [False],
    },
    facets=("country", "color", "category", "size_label"),
)

_ITEM_KEY = ("page_id", "pos", "run_id", "brand_id")


def search_brand_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole-brand requests, flagging brands that are too large for a single request.

    The page count is derived from the result count on page 0, at 60 listings per page. A brand with
    16 or more pages `needs_split` by category, and only its page 0 is ingested. Returns one row per
    item on the valid pages. Also writes each brand's items as CSV with one column per field, and a
    failed-page report.
    """
    pages = read_table(spark, data_dir, "search_pages")
    listings = collect_brands(pages, create_scratch_folder(spark, "search-brands"))
    listing_cols = [
        "id",
        "name",
        "link",
        "price_cents",
        "seller_id",
        "condition_label",
        "pictures",
    ]
    return listings.select(
        *_ITEM_KEY, "page_no", "total_pages", "needs_split", *listing_cols
    )


def search_category_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest category requests into one snapshot per brand and date.

    Each request ingests the valid pages that its reported result count requires, up to 19, and
    takes its date from page 0. Returns one row per item, with its category and sub-category names.
    Stored snapshots contain every item field and the taxonomy keys; a rerun overwrites only its own
    snapshots. Also writes a failed-page report.
    """
    pages, taxonomies = read_tables(spark, data_dir, "search_pages", "search_taxonomy")
    collection = CategoryCollection(
        spark, create_scratch_folder(spark, "search-categories")
    )
    label_cols = ["parent_category", col("sub_category_label").alias("sub_category")]
    listing_cols = ["id", "name", "link", "sold", "price_cents"]
    listings = collection.collect_pages(pages, taxonomies)
    return listings.select(
        *_ITEM_KEY, "snapshot_date", "page_no", *label_cols, *listing_cols
    )


def search_category_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export category runs as flat CSV by brand slug and date, then read them back.

    The files have one column per item field. Returns one row per exported item, with a subset of
    those columns and `filled_count`, its number of non-empty fields. Rows of brands without a slug
    are reported instead of exported.
    """
    pages, taxonomies, brands = read_tables(
        spark, data_dir, "search_pages", "search_taxonomy", "brands"
    )
    listing_cols = "id name description price_cents sold pictures size_label colors_all_name".split()
    column_types = dict(
        page_id="bigint", pos="int", id="bigint", price_cents="bigint", sold="boolean"
    )
    collection = CategoryCollection(
        spark, create_scratch_folder(spark, "search-export")
    )
    collection.collect_pages(pages, taxonomies)
    exported_df = (
        collection.export(brands, always=listing_cols).read().drop("file_order")
    )
    metadata_cols = [
        "page_id",
        "pos",
        "brand_slug",
        "snapshot_date",
        "parent_category",
        "sub_category",
    ]
    field_values = array(*map(quoted, exported_df.drop(*metadata_cols).columns))
    exported_df = exported_df.select(
        *metadata_cols,
        *listing_cols,
        size(array_compact(field_values)).alias("filled_count"),
    )
    return exported_df.withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def search_collect_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a category run, restart it from its own output and enrich it with item conditions.

    The initial run ingests only the first page of each request, which a collector fetches to get
    the result count, and the restart ingests the rest. Returns one row per item in the enriched
    table, with its URL, its stated condition and `is_current`, which marks the row that searches
    use for its id.
    """
    pages, taxonomies, detail_pages = read_tables(
        spark, data_dir, "search_pages", "search_taxonomy", "detail_pages"
    )
    output = create_scratch_folder(spark, "search-enriched")
    CategoryCollection(spark, output).collect_pages(
        pages.filter("page_no = 0"), taxonomies
    )
    listings = CategoryCollection(spark, output).restart(pages, taxonomies)
    label_cols = ["parent_category", col("sub_category_label").alias("sub_category")]
    listing_cols = [
        "id",
        "name",
        "price_cents",
        "sold",
        "url",
        "condition",
        "is_current",
    ]
    enriched_df = store_enriched(listings, detail_pages, f"{output}/enriched")
    return enriched_df.select(
        *_ITEM_KEY, "snapshot_date", "page_no", *label_cols, *listing_cols
    )


def search_item_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet each brand by condition, seller badge, stock, colour, discount and price range.

    These fields exist in the raw pages but not in the saved files. Returns one row per brand,
    `field` and `value`, with the listing count and price statistics in cents, based on each
    listing's latest fetch. `item_facets` accepts arbitrary item fields and price ranges.
    """
    return item_facets(read_table(spark, data_dir, "search_pages"))


def search_resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each brand's latest file by ingesting the categories after its last saved one.

    A brand starts over if it has no file or the file's last category is not in the taxonomy. Rows
    with `origin` 'saved' are identified by row id, and 'new' rows by page and position. New rows
    are persisted as progress for the next restart, and the completed files are written and
    returned.
    """
    snapshots_df, pages, taxonomies = read_tables(
        spark, data_dir, "search_snapshots", "search_pages", "search_taxonomy"
    )
    restart = SearchRestart(spark, create_scratch_folder(spark, "search-restart"))
    resumed_df = restart.resume(snapshots_df, pages, choose_taxonomy(taxonomies))
    is_new = col("page_id").isNotNull()
    sub_category = when(is_new, col("sub_category_label")).otherwise(
        col("sub_category")
    )
    return restart.complete(resumed_df).select(
        when(is_new, "new").otherwise("saved").alias("origin"),
        coalesce("page_id", "row_id").cast("bigint").alias("source_id"),
        coalesce("pos", lit(0)).alias("pos"),
        "brand_id",
        "id",
        "name",
        "price_cents",
        sub_category.alias("sub_category"),
    )


def search_flatten_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all search items to path and value pairs in long format.

    Returns one row per page, item and path, such as 'price_cents' or 'colors_all_0_name'. This
    format needs no schema, so new upstream fields appear immediately. See
    `friperie.functions.flatten` for how arrays and name collisions are handled.
    """
    return items.flatten_long(read_table(spark, data_dir, "search_pages"))


def search_flatten_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all search items into a wide table with one typed column per distinct path.

    Returns one row per page and item. The schema is inferred from the data, and paths missing from
    an item are null. The table is written as Parquet.
    """
    fields_df = checkpoint(
        items.flatten_fields(read_table(spark, data_dir, "search_pages"))
    )
    return write_and_read(
        to_wide_format(fields_df, "fields"),
        f"{create_scratch_folder(spark, 'search-wide')}/items",
    )


def search_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the search marketplace returned each day.

    Returns one row per day, top-level field and type, with the share of that day's items that had
    it and its first-seen date. This gives early warning of schema changes that would break
    downstream jobs.
    """
    return items.schema_drift(read_table(spark, data_dir, "search_pages"))


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's reported result count with the listings collected.

    Returns one row per request. `coverage` is the ratio of distinct listings to the reported count,
    and `beyond_limit` is the number of listings past the marketplace's pagination limit.
    """
    return requests.coverage(
        requests.inspect_pages(read_table(spark, data_dir, "search_pages"))
    )


def hierarchy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized category id and the category names of every search page.

    Ids are compared up to their first '.', because spreadsheets turn 221 into '221.0'. Each name
    comes from the first row of the full taxonomy with that id, and is null if there is no match.
    """
    pages, taxonomies = read_tables(spark, data_dir, "search_pages", "search_taxonomy")
    labelled_pages = label_requests(pages, choose_taxonomy(taxonomies))
    sub_category = col("sub_category_label").alias("sub_category")
    return labelled_pages.select(
        "page_id", "category_key", "parent_category", sub_category
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each brand's most recent file, preferring an in-progress run.

    This is the data a restart loads. The result has exactly one file per brand, with its rows
    unmodified.
    """
    latest_df = snapshots.latest_file_rows(
        read_table(spark, data_dir, "search_snapshots")
    )
    return latest_df.select(
        "row_id", *snapshots.FILE_KEY, "id", "name", "price_cents", "sold"
    )


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly files, then the single-file exports, and return the stored snapshots.

    Snapshots are keyed by brand slug and date. Republishing one overwrites it entirely and leaves
    the others unchanged. Rows of brands without a slug are quarantined.
    """
    snapshots_df, brands = read_tables(spark, data_dir, "search_snapshots", "brands")
    store = snapshots.SnapshotStore(
        spark, create_scratch_folder(spark, "snapshot-store")
    )
    for file_kind in ("dated", "full"):
        store.publish(snapshots_df.filter(col("file_kind") == file_kind), brands)
    snapshot_cols = ["brand_slug", "snapshot_date", "file_kind"]
    return store.snapshots.read().select(
        "row_id", *snapshot_cols, "id", "name", "price_cents"
    )


def snapshot_category_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each brand's saved category paths, flagging those not found in any taxonomy.

    Returns one row per brand and combination of the four level names, including nulls. An unknown
    path usually indicates a renamed category, which makes a restart begin at the first category.
    """
    snapshots_df, taxonomies = read_tables(
        spark, data_dir, "search_snapshots", "search_taxonomy"
    )
    return snapshots.category_combinations(snapshots_df, taxonomies)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each brand's consecutive dated snapshots.

    Returns one row per listing that was 'added', 'removed', 'sold' or 'repriced' since the brand's
    previous snapshot, with its old and new price. Unchanged listings and a brand's first snapshot
    produce no rows.
    """
    return snapshots.diff_snapshots(read_table(spark, data_dir, "search_snapshots"))


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest unsold women's clothes and bags, with facets, price statistics and total.

    The result is one table: `section` 'item' holds the first page, while 'facet', 'stat' and
    'total' cover all matches. `browse.search` accepts any filters, facets, order, page and fields.
    """
    snapshots_df = read_table(spark, data_dir, "search_snapshots")
    return browse.search(snapshots_df, WOMENS_CLOTHES_AND_BAGS).as_sections()


def hierarchy_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match current listings against each taxonomy row.

    A taxonomy row filters only on the levels it specifies, so a listing usually matches several.
    Returns one row per matching taxonomy row and listing.
    """
    filters = read_table(spark, data_dir, "search_taxonomy").select(
        "ord", "taxonomy", *LEVELS
    )
    listings = _current(spark, data_dir, "brand_id", "price_cents", *LEVELS)
    matched_df = apply_filter_table(listings, filters, LEVELS)
    return matched_df.select("ord", "id", "taxonomy", "brand_id", "price_cents")


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's current listings by facet field and value.

    Returns one row per brand, field and non-null value, cast to string. These are the counts that a
    search page shows beside its filters.
    """
    listings = _current(spark, data_dir, "brand_id", *browse.FACET_FIELDS)
    return value_counts(listings, browse.FACET_FIELDS, ["brand_id"])


def facet_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, in cents, for each brand's current listings.

    Returns one row per brand and includes sold listings. Listings without a price contribute only
    to `listing_count`.
    """
    listings = _current(spark, data_dir, "brand_id", "price_cents")
    rename_map = {name: f"{name}_cents" for name in ("min", "max", "sum", "avg")}
    stats = numeric_stats(listings, "price_cents", ["brand_id"])
    return stats.withColumnsRenamed(rename_map | {"count": "price_count"})


def facet_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's current listings by price range.

    Returns six rows per brand, including empty ranges. Lower bounds are inclusive, upper bounds are
    exclusive, and the last range has no upper bound.
    """
    listings = _current(spark, data_dir, "brand_id", "price_cents")
    ranges = range_counts(
        listings, "price_cents", browse.PRICE_RANGE_STARTS, ["brand_id"]
    )
    return ranges.withColumnsRenamed({"start": "from_cents", "end": "to_cents"})


def recency_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all current listings, sorted newest first and paginated.

    `sort_rank` starts at 1 and spans all brands. Pages hold 60 listings and are numbered from 0.
    Listings without a creation time sort last.
    """
    listings = snapshots.current_listings(
        read_table(spark, data_dir, "search_snapshots")
    )
    # Checkpoint because the sort evaluates its input twice, first to sample range boundaries.
    listings = checkpoint(listings)
    path = f"{create_scratch_folder(spark, 'recency-export')}/listings"
    exported_df = write_and_read(browse.sort_into_pages(listings), path)
    return exported_df.select("id", "brand_id", "created_at", "sort_rank", "page_no")


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return snapshots.current_listings(
        read_table(spark, data_dir, "search_snapshots"), columns
    )
