"""CLI command handlers. Each reads tables from `args.data` and writes to `args.output`."""

import logging
import time
from argparse import Namespace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from friperie.catalog.collection import CatalogCollection, TargetedRun
from friperie.catalog.ingest import ListingIngest
from friperie.catalog.listings import audit_listings, compact_listings
from friperie.catalog.resume import TaxonomyWalk
from friperie.catalog.taxonomy import ALL
from friperie.conditions.detail_pages import export_enriched, store_enriched
from friperie.functions.times import from_epoch
from friperie.landing import imports
from friperie.landing.archive import PayloadArchive, stream_payload_files
from friperie.landing.validation import validate_pages
from friperie.logs.responses import read_log_files
from friperie.models import asking_price, sale_likelihood, text_labels
from friperie.plans.catalog import plan_targeted_runs
from friperie.reports import available_queries
from friperie.search import browse
from friperie.search.collection import CategoryCollection, collect_brands
from friperie.search.item_facets import ITEM_FACETS, ItemFacet, item_facets
from friperie.search.resume import SearchRestart
from friperie.search.snapshots import SnapshotStore
from friperie.search.taxonomy import choose_taxonomy
from friperie.shops.articles import extract_articles
from friperie.shops.export import export_articles, export_condition_prices
from friperie.sources.csv_files import read_csv, write_csv
from friperie.sources.stored import read_stored
from friperie.sources.tables import read_table, read_tables, stream_table, table_path
from friperie.streaming.catalog_pages import CatalogIngest, PriceDropAlerts
from friperie.streaming.error_episodes import ErrorEpisodes
from friperie.streaming.search_listings import ConditionEnrichment, SoldListings
from friperie.streaming.shop_stock import ShopStock
from friperie.streaming.sightings import DailyPrices, DailyListingDeduplication

log = logging.getLogger(__name__)

# Table name -> job that imports it from raw collector files.
IMPORTS = {
    "catalog_pages": imports.import_catalog_pages,
    "catalog_listings": imports.import_catalog_checkpoints,
    "feed_state": imports.import_feed_state,
    "search_snapshots": imports.import_search_files,
    "response_logs": read_log_files,
    **{
        table: partial(imports.import_csv_table, table=table)
        for table in "brands catalog_taxonomy search_taxonomy article_prices exchange_rates".split()
    },
}
# Model name -> (training or scoring job, input tables).
TRAINERS = {
    "price": (asking_price.learn_prices, ["catalog_listings"]),
    "sale": (sale_likelihood.learn_sales, ["search_snapshots"]),
    "category": (
        text_labels.learn_categories,
        ["catalog_listings", "search_snapshots"],
    ),
    "condition": (text_labels.learn_conditions, ["search_snapshots", "detail_pages"]),
}
SCORERS = {
    "price": (asking_price.score_prices, ["catalog_listings"]),
    "sale": (sale_likelihood.score_sales, ["search_snapshots"]),
    "category": (text_labels.score_categories, ["search_snapshots"]),
    "condition": (text_labels.score_conditions, ["search_snapshots"]),
}
# Streaming job name -> (job class, streaming input tables, static input tables).
STREAMS = {
    "ingest": (CatalogIngest, ["catalog_pages"], ["catalog_taxonomy"]),
    "price-drops": (PriceDropAlerts, ["catalog_pages"], ["catalog_listings"]),
    "sightings": (DailyListingDeduplication, ["catalog_listings"], []),
    "daily-prices": (DailyPrices, ["catalog_listings"], []),
    "sales": (SoldListings, ["search_snapshots"], []),
    "conditions": (ConditionEnrichment, ["search_snapshots", "detail_pages"], []),
    "errors": (ErrorEpisodes, ["response_logs"], []),
    "shop-stock": (ShopStock, ["shop_history_pages"], ["brands"]),
}


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Import raw collector files from the data path into a table in the output directory."""
    options = {}
    if args.table == "search_snapshots":
        options["brands"] = read_table(spark, args.output, "brands")
    elif args.table == "catalog_pages":
        options["targeted"] = not args.walk
    df = IMPORTS[args.table](spark, args.data, **options)
    df.write.parquet(table_path(args.output, args.table))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate landed catalogue and search responses, and quarantine the invalid ones."""
    catalog_pages, search_pages = read_tables(
        spark, args.data, "catalog_pages", "search_pages"
    )
    _log_verdicts(
        validate_pages({"catalog": catalog_pages, "search": search_pages}, args.output)
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add the raw catalogue responses to an archive."""
    PayloadArchive(spark, args.output).add(
        read_table(spark, args.data, "catalog_pages")
    )


def plan_catalog(spark: SparkSession, args: Namespace) -> None:
    """Write the page requests for a targeted catalogue run starting now to CSV."""
    now = lit(int(time.time()))
    run = {
        "run_id": now,
        "cats_arg": lit(args.categories),
        "started_at": from_epoch(now),
    }
    taxonomy, state = read_tables(spark, args.data, "catalog_taxonomy", "feed_state")
    runs = (
        _read_table_for_brands(spark, args, "brands")
        .select("brand_id")
        .withColumns(run)
    )
    write_csv(
        plan_targeted_runs(runs, taxonomy, state, args.pages, args.order), args.output
    )


def collect_catalog(spark: SparkSession, args: Namespace) -> None:
    """Collect targeted catalogue runs, in delta or full mode."""
    run = TargetedRun(args.brands, args.categories, args.pages, args.mode)
    collection = CatalogCollection(spark, args.output)
    if args.import_state:
        collection.state.upsert(read_table(spark, args.data, "feed_state"), "imported")
    pages, taxonomy = read_tables(spark, args.data, "catalog_pages", "catalog_taxonomy")
    collection.collect_pages(pages, taxonomy, run)


def resume_catalog(spark: SparkSession, args: Namespace) -> None:
    """Resume each brand's traversal of the flat taxonomy."""
    pages = _read_table_for_brands(spark, args, "catalog_pages")
    taxonomy = read_table(spark, args.data, "catalog_taxonomy")
    walk = TaxonomyWalk(spark, args.output)
    if args.import_saved:
        walk.import_saved(read_table(spark, args.data, "catalog_listings"), taxonomy)
    walk.resume(pages, taxonomy, args.start_category)


def export_walks(spark: SparkSession, args: Namespace) -> None:
    """Export the taxonomy walks stored by resume-catalog to CSV in the same output directory."""
    taxonomy = read_table(spark, args.data, "catalog_taxonomy")
    TaxonomyWalk(spark, args.output).export(taxonomy, _brand_filter(args))


def merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert all landed catalogue pages into the table of current listings."""
    pages, taxonomy = read_tables(spark, args.data, "catalog_pages", "catalog_taxonomy")
    saved_listings = (
        read_table(spark, args.data, "catalog_listings") if args.import_saved else None
    )
    ListingIngest(spark, args.output).merge(pages, taxonomy, saved_listings)


def compact_catalog(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the saved catalogue rows to one per listing and category."""
    compact_listings(read_table(spark, args.data, "catalog_listings"), args.output)


def audit_catalog(spark: SparkSession, args: Namespace) -> None:
    """Split the saved catalogue listings into valid and quarantined rows."""
    listings, taxonomy = read_tables(
        spark, args.data, "catalog_listings", "catalog_taxonomy"
    )
    _log_verdicts(audit_listings(listings, taxonomy, args.output))


def collect_search_brands(spark: SparkSession, args: Namespace) -> None:
    """Collect brand-level search requests into one CSV directory per brand."""
    collect_brands(_read_table_for_brands(spark, args, "search_pages"), args.output)


def collect_search_categories(spark: SparkSession, args: Namespace) -> None:
    """Collect taxonomy-driven search requests into snapshots."""
    pages = _read_table_for_brands(spark, args, "search_pages")
    taxonomies = read_table(spark, args.data, "search_taxonomy")
    collection = CategoryCollection(spark, args.output)
    collect_fn = collection.restart if args.restart else collection.collect_pages
    collect_fn(pages, taxonomies, args.taxonomy, dated=not args.single)


def export_search_categories(spark: SparkSession, args: Namespace) -> None:
    """Export the collect-search-categories snapshots in the output directory to flat CSV."""
    brands = read_table(spark, args.data, "brands")
    CategoryCollection(spark, args.output).export(
        brands, not args.single, _brand_filter(args)
    )


def resume_search(spark: SparkSession, args: Namespace) -> None:
    """Resume each brand's search run after its last saved category."""
    saved_listings = _saved_listings(spark, args).filter(_brand_filter(args))
    pages = _read_table_for_brands(spark, args, "search_pages")
    taxonomy = choose_taxonomy(
        read_table(spark, args.data, "search_taxonomy"), args.taxonomy
    )
    restart = SearchRestart(spark, args.output)
    restart.complete(restart.resume(saved_listings, pages, taxonomy))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the saved search files of one kind as snapshots by brand and date."""
    df = _read_table_for_brands(spark, args, "search_snapshots")
    brands = read_table(spark, args.data, "brands")
    SnapshotStore(spark, args.output).publish(
        df.filter(df.file_kind == args.kind), brands
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Run a search request and write its items, facets and statistics to CSV."""
    filters = {}
    for name, value in args.where:
        filters.setdefault(name, []).append(value)
    request = browse.SearchRequest(
        filters,
        args.text,
        args.facets,
        args.order,
        args.page,
        args.page_size,
        args.fields,
    )
    result = browse.search(_saved_listings(spark, args), request)
    write_csv(result.as_sections(), args.output)


def facet_items(spark: SparkSession, args: Namespace) -> None:
    """Write each brand's search listing counts by item field and price range to CSV."""
    facets = {name: ITEM_FACETS.get(name, ItemFacet(name)) for name in args.facets}
    pages = read_table(spark, args.data, "search_pages")
    write_csv(item_facets(pages, facets, args.price_starts), args.output)


def enrich_conditions(spark: SparkSession, args: Namespace) -> None:
    """Write saved search listings enriched with their absolute URL and item condition."""
    pages = read_table(spark, args.data, "detail_pages")
    if args.stored:
        store_enriched(_saved_listings(spark, args), pages, args.output, args.host)
    else:
        listings_path = args.listings or table_path(args.data, "search_snapshots")
        export_enriched(spark, listings_path, pages, args.output, args.host)


def export_shops(spark: SparkSession, args: Namespace) -> None:
    """Export shop articles and their price summary, using the output as a directory prefix."""
    pages, brands = read_tables(spark, args.data, "shop_pages", "brands")
    export_articles(pages, brands, args.output, args.brand)


def export_shop_prices(spark: SparkSession, args: Namespace) -> None:
    """Export shop prices by type and condition, using the output as a directory prefix."""
    if args.articles:
        schema = "brand_id bigint, article_id bigint, type string, state string"
        articles = read_csv(spark, args.articles, schema)
    else:
        pages, brands = read_tables(spark, args.data, "shop_pages", "brands")
        articles = extract_articles(pages, brands, ["article_id", "type", "state"])
    export_condition_prices(
        articles, read_table(spark, args.data, "article_prices"), args.output
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, and save it with its held-out score and its predictions."""
    train_fn, tables = TRAINERS[args.model]
    predictions = train_fn(*read_tables(spark, args.data, *tables), args.output)
    predictions.write.parquet(f"{args.output}/predictions")


def score(spark: SparkSession, args: Namespace) -> None:
    """Write the predictions of a saved model for the current listings."""
    score_fn, tables = SCORERS[args.model]
    score_fn(*read_tables(spark, args.data, *tables), args.model_dir).write.parquet(
        args.output
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint if the output path is reused."""
    job_cls, streaming_tables, static_tables = STREAMS[args.job]
    if args.lateness and job_cls is not DailyListingDeduplication:
        raise ValueError("only the 'sightings' job takes a lateness limit")
    options = {"lateness": args.lateness} if args.lateness else {}
    if not args.responses:
        inputs = [stream_table(spark, args.data, name) for name in streaming_tables]
    elif streaming_tables == ["catalog_pages"]:
        inputs = [stream_payload_files(spark, args.responses)]
    else:
        raise ValueError(f"the {args.job!r} job does not read catalogue responses")
    inputs += read_tables(spark, args.data, *static_tables)
    job_cls(spark, args.output, args.every).start(*inputs, **options).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result."""
    result = available_queries()[args.name](spark, args.data)
    if args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _brand_filter(args: Namespace) -> Column:
    return lit(True) if args.brands == ALL else col("brand_id").isin(*args.brands)


def _read_table_for_brands(
    spark: SparkSession, args: Namespace, table: str
) -> DataFrame:
    return read_table(spark, args.data, table).filter(_brand_filter(args))


def _saved_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.listings:
        return read_stored(spark, args.listings)
    return read_table(spark, args.data, "search_snapshots")


def _log_verdicts(validation_results: DataFrame) -> None:
    for verdict, count in sorted(
        validation_results.groupBy("verdict").count().collect()
    ):
        log.info("%s: %d rows", verdict, count)
