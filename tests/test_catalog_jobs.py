"""Test the output of the catalog jobs and their behavior when interrupted or rerun.

The malformed payloads are synthetic.
"""

from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from friperie.catalog.browse import listing_page
from friperie.catalog.collection import CatalogCollection, TargetedRun
from friperie.catalog.ingest import ListingIngest
from friperie.catalog.items import ITEM_COLUMNS
from friperie.catalog.listings import audit_listings, compact_listings
from friperie.catalog.resume import TaxonomyWalk
from friperie.catalog.state import state_table, update_state
from friperie.catalog.taxonomy import label_categories
from friperie.sources.tables import read_tables
from tests.support import (
    read_csv_rows,
    make_items_payload,
    run_reference_query,
    table,
    values,
)

FULL_RUN = TargetedRun("all", "all")


@pytest.fixture
def taxonomy(spark):
    names = {10: "Robe", 20: "Sac", 30: "Jupe"}
    rows = [{"category_id": key, "category_name": name} for key, name in names.items()]
    return table(spark, "catalog_taxonomy", rows)


def page(*ids, **columns) -> dict:
    return {"cats_arg": "all", "payload": make_items_payload(*ids), **columns}


FIRST_RUN = [
    page(6, 5),
    page(4, 3, page_no=2),
    page(2, 1, page_no=3),
    page(7, category_id=99),
    page(category_id=20, payload="<html>"),
]
SECOND_RUN = [page(8, 6, run_id=2), page(5, 4, run_id=2, page_no=2)]


def make_collection_with_state(spark, output) -> CatalogCollection:
    collection = CatalogCollection(spark, output)
    collection.state.upsert(
        table(spark, "feed_state", [{"last_seen_item_id": 4}]), "imported"
    )
    return collection


def test_delta_runs_stop_at_last_seen_listing_and_skip_completed_scans(
    spark, output, taxonomy
):
    collection = make_collection_with_state(spark, output)
    first_run = table(spark, "catalog_pages", FIRST_RUN)
    listings = collection.collect_pages(first_run, taxonomy, FULL_RUN)
    assert values(listings, "id") == [3, 4, 5, 6]
    assert {*ITEM_COLUMNS, "category_id", "category_name"} <= set(listings.columns)
    assert values(collection.state.read(), "last_seen_item_id") == [6]

    both_runs = table(spark, "catalog_pages", FIRST_RUN + SECOND_RUN)
    listings = collection.collect_pages(both_runs, taxonomy, FULL_RUN)
    assert values(listings, "id") == [3, 4, 5, 6, 6, 8]
    assert values(collection.state.read(), "last_seen_item_id") == [8]
    expected_quarantine = [
        ("corrupt", "<html>"),
        ("unknown_category", make_items_payload(7)),
    ]
    assert (
        values(collection.quarantine.read(), "reason", "payload") == expected_quarantine
    )


def collect_incrementally(
    spark, collection, taxonomy, *batches: list[dict]
) -> list[list[int]]:
    """Run the collection on the cumulative batches and return the stored IDs after each run."""
    landed_pages, ids_per_run = [], []
    for batch in batches:
        landed_pages += batch
        pages = table(spark, "catalog_pages", landed_pages)
        ids_per_run.append(
            values(collection.collect_pages(pages, taxonomy, FULL_RUN), "id")
        )
    return ids_per_run


def test_late_page_resumes_scan_with_original_watermark(spark, output, taxonomy):
    incomplete = [
        page(9),
        page(page_no=2, payload="{"),
        page(4, page_no=3),
        page(2, page_no=4),
    ]
    retried = [page(7, page_no=2), page(10, 9)]
    past_watermark = [page(3, page_no=4)]
    collection = make_collection_with_state(spark, output)
    actual = collect_incrementally(
        spark, collection, taxonomy, incomplete, retried, past_watermark
    )
    assert actual == [[9], [4, 7, 9], [4, 7, 9]]


def test_late_run_does_not_rewind_state(spark, output, taxonomy):
    collection = make_collection_with_state(spark, output)
    actual = collect_incrementally(
        spark, collection, taxonomy, [page(8, run_id=2)], [page(6)]
    )
    assert actual == [[8], [6, 8]]
    assert values(collection.state.read(), "last_seen_item_id") == [8]


@pytest.mark.parametrize("mode", ["delta", "full"])
def test_incremental_collection_matches_single_batch(spark, rough_dir, output, mode):
    table_names = ["catalog_pages", "catalog_taxonomy", "feed_state"]
    pages, categories, saved_state = read_tables(spark, rough_dir, *table_names)
    collection = CatalogCollection(spark, output)
    run = TargetedRun("all", "all", mode=mode)
    collection.state.upsert(saved_state)
    for predicate in ("page_no in (1, 3) and run_id < 6", "page_no != 4", "true"):
        listings = collection.collect_pages(pages.filter(predicate), categories, run)
    reference_rows = run_reference_query(rough_dir, f"catalog_{mode}_collection")
    expected = sorted((row["page_id"], row["pos"]) for row in reference_rows)
    assert values(listings, "page_id", "pos") == expected


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("stopped_table", ["listings", "quarantine", "state"])
def test_restart_does_not_lose_or_duplicate_rows(
    spark, output, taxonomy, stopped_table
):
    interrupted = make_collection_with_state(spark, output)
    getattr(interrupted, stopped_table).append = stop
    with pytest.raises(InterruptedError):
        interrupted.collect_pages(
            table(spark, "catalog_pages", FIRST_RUN), taxonomy, FULL_RUN
        )

    restarted = make_collection_with_state(spark, output)
    both_runs = table(spark, "catalog_pages", FIRST_RUN + SECOND_RUN)
    listings = restarted.collect_pages(both_runs, taxonomy, FULL_RUN)
    assert values(listings, "id") == [3, 4, 5, 6, 6, 8]
    assert values(restarted.state.read(), "last_seen_item_id") == [8]


def test_restart_completes_interrupted_run_without_its_pages(spark, output, taxonomy):
    interrupted = make_collection_with_state(spark, output)
    interrupted.state.append = interrupted.quarantine.append = stop
    with pytest.raises(InterruptedError):
        interrupted.collect_pages(
            table(spark, "catalog_pages", FIRST_RUN), taxonomy, FULL_RUN
        )
    new_pages = [row | {"page_id": 50 + i} for i, row in enumerate(SECOND_RUN)]
    restarted = CatalogCollection(spark, output)
    assert collect_incrementally(spark, restarted, taxonomy, new_pages) == [
        [3, 4, 5, 6, 6, 8]
    ]
    assert restarted.quarantine.read().count() == 2


def test_delta_run_after_full_run_advances_state(spark, output, taxonomy):
    collection = CatalogCollection(spark, output)
    pages = table(spark, "catalog_pages", FIRST_RUN)
    collection.collect_pages(pages, taxonomy, TargetedRun("all", "all", mode="full"))
    assert values(collection.collect_pages(pages, taxonomy, FULL_RUN), "id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert values(collection.state.read(), "last_seen_item_id") == [6]


def test_category_is_collected_once_added_to_taxonomy(spark, output, taxonomy):
    collection = CatalogCollection(spark, output)
    partial_taxonomy = taxonomy.filter("category_id != 10")
    assert collect_incrementally(spark, collection, partial_taxonomy, [page(1)]) == [[]]
    assert collect_incrementally(spark, collection, taxonomy, [page(1)]) == [[1]]


def test_full_mode_filters_to_target_and_preserves_state(
    spark, output, taxonomy, caplog
):
    off_target = [
        page(50, brand_id=2),
        page(51, category_id=30),
        page(52, run_id=3, cats_arg="20,x"),
    ]
    pages = table(
        spark, "catalog_pages", FIRST_RUN + off_target + [page(53, page_no=4)]
    )
    collection = make_collection_with_state(spark, output)
    run = TargetedRun([1], "10.0, robes", max_pages=3, mode="full")
    assert values(collection.collect_pages(pages, taxonomy, run), "id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert values(collection.state.read(), "last_seen_item_id") == [4]
    assert values(collection.invalid_tokens.read(), "run_id", "token") == [(3, "x")]
    assert "robes" in caplog.text


@pytest.mark.parametrize(
    "arguments", [([], "all"), ([1], " "), ("1", "all"), ([1], "1", 0)]
)
def test_targeted_run_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        TargetedRun(*arguments)


def test_strict_labeling_fails_on_unknown_category(spark, taxonomy):
    df = table(spark, "catalog_listings", [{"category_id": 10}, {"category_id": 99}])
    assert (
        label_categories(df.filter("category_id = 10"), taxonomy, strict=True).count()
        == 1
    )
    with pytest.raises(Exception, match="unknown category id 99"):
        label_categories(df, taxonomy, strict=True).count()


def make_crawled_pages(spark):
    rows = [
        page(key + 1, key + 2, category_id=key, cats_arg=None) for key in (10, 20, 30)
    ]
    return table(spark, "catalog_pages", rows)


def test_walk_resumes_from_last_category_idempotently(spark, output, taxonomy):
    saved_df = table(
        spark, "catalog_listings", [{"id": 1}, {"id": 2, "category_id": 20}]
    )
    walk = TaxonomyWalk(spark, output)
    walk.import_saved(saved_df, taxonomy)
    assert values(walk.resume(make_crawled_pages(spark), taxonomy), "id") == [
        1,
        2,
        21,
        22,
        31,
        32,
    ]
    assert values(walk.report.read()) == [(1, 2, 2, 4)]

    walk.import_saved(saved_df, taxonomy)
    walk.resume(make_crawled_pages(spark), taxonomy)
    assert values(walk.load(1), "id") == [1, 2, 21, 22, 31, 32]


def test_walk_preserves_fractional_counts(spark, output, taxonomy):
    walk = TaxonomyWalk(spark, output)
    walk.import_saved(table(spark, "catalog_listings", [{"view_count": 3}]), taxonomy)
    pages = table(
        spark, "catalog_pages", [{"payload": make_items_payload(1, view_count=".5")}]
    )
    assert values(walk.resume(pages, taxonomy), "view_count") == [0.5, 3]


def test_walk_export_overwrites_only_selected_run(spark, output, taxonomy):
    walk = TaxonomyWalk(spark, output)
    first_batch = [page(2, 1, category_id=20), page(9, run_id=2)]
    for pages in (
        first_batch,
        [*first_batch, page(4, 3), page(8, run_id=2, page_no=2)],
    ):
        pages_df = table(
            spark, "catalog_pages", [row | {"cats_arg": None} for row in pages]
        )
        walk.resume(pages_df, taxonomy, start_category=10)
        walk.export(taxonomy, None if pages is first_batch else col("run_id") == 1)
    assert set(values(walk.exports.read(), "run_id", "export_name")) == {
        (1, "1_2"),
        (2, "1_1"),
    }
    export_dir = urlparse(walk.exports.writes()[-1].folder).path
    rows = read_csv_rows(f"{export_dir}/run_id=1/brand_id=1/export_name=1_2")
    assert [row["id"] for row in rows] == ["4", "3", "2", "1"] and len(rows[0]) == 36


def test_walk_starts_at_given_category(spark, output, taxonomy):
    walk = TaxonomyWalk(spark, output)
    assert values(
        walk.resume(make_crawled_pages(spark), taxonomy, start_category=30), "id"
    ) == [31, 32]
    with pytest.raises(ValueError, match="99"):
        walk.resume(make_crawled_pages(spark), taxonomy, start_category=99)


def test_merge_is_idempotent_and_prefers_pages_over_saved_rows(spark, output, taxonomy):
    landed_pages = [
        {"payload": make_items_payload(1, None, title="new")},
        *FIRST_RUN[3:],
    ]
    pages = table(spark, "catalog_pages", landed_pages)
    saved_rows = [{"id": key, "title": "saved"} for key in (1, 2, None)]
    saved_df = table(spark, "catalog_listings", saved_rows)
    ingest = ListingIngest(spark, output)
    ingest.merge(pages, taxonomy)
    assert values(ingest.merge(pages, taxonomy, saved_df), "id", "title") == [
        (1, "new"),
        (2, "saved"),
    ]
    expected_reasons = ["corrupt", "no_id", "no_id", "unknown_category"]
    assert values(ingest.quarantine.read(), "reason") == expected_reasons


def test_state_update_is_persisted_and_idempotent(spark, output):
    state = state_table(spark, output)
    pages = table(spark, "catalog_pages", SECOND_RUN)
    assert values(update_state(state, pages), "last_seen_item_id", "action") == [
        (8, "inserted")
    ]
    assert values(update_state(state, pages), "last_seen_item_id", "action") == [
        (8, "updated")
    ]
    assert values(state.read(), "last_seen_item_id") == [8]


def test_audit_and_compaction_account_for_every_row(spark, data_dir, output):
    saved_df, categories = read_tables(
        spark, data_dir, "catalog_listings", "catalog_taxonomy"
    )
    audit_listings(saved_df, categories, f"{output}/audit")
    clean_df = spark.read.parquet(f"{output}/audit/verdict=clean")
    quarantine_df = spark.read.parquet(f"{output}/audit/verdict=quarantine")
    assert values(clean_df.union(quarantine_df), "row_id") == values(saved_df, "row_id")

    compacted_df = compact_listings(saved_df, f"{output}/compact")
    missing_id_df = spark.read.parquet(f"{output}/compact/quarantine")
    assert set(saved_df.columns) <= set(compacted_df.columns)
    assert (
        sum(values(compacted_df, "row_count")) + missing_id_df.count()
        == saved_df.count()
    )


def test_missing_values_sort_last_in_every_order(spark):
    prices = [None, 5.0, float("nan"), 2.0, 5.0]
    rows = [{"id": key, "price_amount": price} for key, price in enumerate(prices)]
    saved_df = table(spark, "catalog_listings", rows)

    def get_listing_ids(**options) -> list[int]:
        return [key for _, key in values(listing_page(saved_df, [], **options))]

    assert get_listing_ids(order="price_low_to_high") == [3, 4, 1, 2, 0]
    assert get_listing_ids(order="price_high_to_low") == [4, 1, 3, 2, 0]
    assert get_listing_ids(order="newest_first", page_no=2, page_size=2) == [2, 1]
