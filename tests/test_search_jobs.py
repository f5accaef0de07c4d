"""Tests for the output and rerun behavior of the search jobs.

Malformed payloads are synthetic.
"""

from collections import defaultdict
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from friperie.conditions.detail_pages import (
    ENTRY_CLASS,
    export_enriched,
    store_enriched,
)
from friperie.search import queries
from friperie.search.browse import SearchRequest, search, sort_into_pages
from friperie.search.collection import CategoryCollection, collect_brands
from friperie.search.resume import SearchRestart
from friperie.search.snapshots import (
    SEARCH_HOST,
    SnapshotStore,
    current_listings,
    latest_file_rows,
)
from friperie.search.taxonomy import choose_taxonomy
from friperie.sources.csv_files import write_csv
from friperie.sources.stored import read_stored
from friperie.sources.tables import read_table, read_tables
from tests.support import (
    NOON,
    make_arrow_table,
    read_csv_rows,
    make_items_payload,
    run_sql,
    settings,
    get_shuffled_columns,
    run_reference_query,
    table,
    values,
    write_tables,
)

CATEGORY_NAMES = ("Robes", "Sacs", "Jupes")


@pytest.fixture
def taxonomies(spark):
    rows = [
        {
            "universe": "Femme",
            "universe_id": 1,
            "category": name,
            "category_id": f"{category_id}.0",
        }
        for category_id, name in enumerate(CATEGORY_NAMES)
    ]
    macro_row = rows[0] | {"taxonomy": "macro", "category": "Vêtements"}
    return table(spark, "search_taxonomy", [*rows, macro_row])


def make_category_page(category: int, *ids, count: int = 1, **overrides) -> dict:
    payload = make_items_payload(*ids, count=count)
    return {
        "universe_id": 1,
        "category_id": str(category),
        "payload": payload,
        **overrides,
    }


def test_brand_collection_writes_every_field_and_reports_failures(spark, output):
    page_rows = [
        {
            "payload": make_items_payload(
                1, count=181, brand={"id": 5}, extra={"réf. atelier": "a,b"}
            )
        },
        {"page_no": 1, "payload": "<html>"},
        {"page_no": 3, "payload": make_items_payload(2)},
        {"brand_id": 2, "payload": make_items_payload(3, count=901)},
        {"brand_id": 2, "page_no": 1, "payload": make_items_payload(4)},
    ]
    listings_df = collect_brands(table(spark, "search_pages", page_rows), output)
    assert values(listings_df, "id", "needs_split") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    first_brand_rows = read_csv_rows(f"{output}/csv/requested_brand=1")
    exported = {
        row["id"]: (row["brand_id"], row["extra_réf. atelier"])
        for row in first_brand_rows
    }
    assert exported == {"1": ("5", "a,b"), "2": ("", "")}
    failures = {
        row["page_no"]: row["reason"] for row in read_csv_rows(f"{output}/failed_pages")
    }
    assert failures == {"1": "failed", "2": "absent"}


def test_rerun_overwrites_only_matching_snapshots(spark, output, taxonomies):
    next_day_run = {"run_id": 2, "fetched_at": NOON + timedelta(days=1)}
    initial_rows = [
        make_category_page(0, 1),
        make_category_page(0, 2, brand_id=2),
        make_category_page(1, 3, **next_day_run),
    ]
    collection = CategoryCollection(spark, output)
    collection.collect_pages(table(spark, "search_pages", initial_rows), taxonomies)
    rerun_df = table(
        spark, "search_pages", [make_category_page(2, 4, count=61, run_id=3)]
    )
    stored_df = collection.collect_pages(rerun_df, taxonomies)
    expected = [
        (2, "Femme", "Robes", "0"),
        (3, "Femme", "Sacs", "1"),
        (4, "Femme", "Jupes", "2"),
    ]
    assert values(stored_df, "id", "universe", "category", "category_id") == expected
    assert values(collection.failed_pages.read(), "run_id", "page_no") == [(3, 1)]
    assert values(collection.load(1, NOON.date()), "category", "id") == [("Jupes", 4)]


def test_macro_taxonomy_with_undated_output(spark, output, taxonomies):
    collection = CategoryCollection(spark, output)
    for day, listing_id in enumerate([1, 2]):
        page_rows = [
            make_category_page(0, listing_id, fetched_at=NOON + timedelta(days=day))
        ]
        pages_df = table(spark, "search_pages", page_rows)
        stored_df = collection.collect_pages(pages_df, taxonomies, "macro", dated=False)
    assert values(stored_df, "id", "parent_category", "file_kind") == [
        (2, "Vêtements", "full")
    ]
    assert not collection.dated.exists()


def test_second_restart_resumes_from_first(spark, output, taxonomies):
    saved_rows = [
        {"id": 1, "universe": "Femme", "category": "Robes"},
        {"id": 2, "brand_id": 2, "universe": "Femme", "category": "Retirée"},
    ]
    saved_df = table(spark, "search_snapshots", saved_rows)
    page_rows = [
        make_category_page(0, 10),
        make_category_page(1, 11),
        make_category_page(0, 20, brand_id=2),
    ]
    taxonomy_df = choose_taxonomy(taxonomies)

    def resume(snapshots_df):
        restart = SearchRestart(spark, output)
        resumed_df = restart.resume(
            snapshots_df, table(spark, "search_pages", page_rows), taxonomy_df
        )
        return values(restart.complete(resumed_df), "id")

    assert resume(saved_df) == [1, 2, 11, 20]

    page_rows += [
        make_category_page(1, 12, run_id=2),
        make_category_page(2, 13, run_id=2),
    ]
    assert resume(saved_df) == [1, 2, 11, 12, 13, 20]

    newer_snapshot = saved_rows[0] | {
        "id": 3,
        "category": "Sacs",
        "snapshot_date": date(2025, 4, 1),
    }
    assert resume(table(spark, "search_snapshots", [*saved_rows, newer_snapshot])) == [
        2,
        3,
        13,
        20,
    ]


def test_incremental_resume_matches_single_batch(spark, rough_dir, output):
    table_names = ["search_snapshots", "search_pages", "search_taxonomy"]
    saved_df, pages_df, taxonomies_df = read_tables(spark, rough_dir, *table_names)
    restart = SearchRestart(spark, output)
    for predicate in ("page_no < 2 and page_id % 3 > 0", "true"):
        resumed_df = restart.resume(
            saved_df, pages_df.filter(predicate), choose_taxonomy(taxonomies_df)
        )
    completed_df = latest_file_rows(restart.complete(resumed_df))
    batch_rows = run_reference_query(rough_dir, "search_resume_collection")
    new_keys = sorted(
        (row["source_id"], row["pos"]) for row in batch_rows if row["origin"] == "new"
    )
    assert (
        values(completed_df.dropna(subset=["page_id"]), "page_id", "pos")
        == new_keys
        != []
    )
    assert len(set(values(completed_df, "row_id"))) == len(batch_rows)


def test_rerun_overwrites_only_matching_failed_pages(spark, output, taxonomies):
    collection = CategoryCollection(spark, output)
    first_pages = [
        make_category_page(0, 1, count=61, brand_id=brand_id) for brand_id in (1, 2)
    ]
    for page_rows in (
        first_pages,
        [first_pages[0], make_category_page(0, 2, page_no=1)],
    ):
        collection.collect_pages(table(spark, "search_pages", page_rows), taxonomies)
    assert values(collection.failed_pages.read(), "brand_id", "page_no") == [(2, 1)]


def test_search_pipeline_end_to_end(spark, output, taxonomies):
    def make_listing_page(category: int, listing_id: int, **overrides) -> dict:
        payload = make_items_payload(listing_id, count=61, link=f"/{listing_id}")
        return make_category_page(category, **overrides) | {"payload": payload}

    page_rows = [
        make_listing_page(0, 1),
        make_listing_page(0, 7, brand_id=2),
        make_listing_page(0, 8, run_id=2),
    ]
    collection = CategoryCollection(spark, output)
    for _ in range(2):
        collection.collect_pages(table(spark, "search_pages", page_rows), taxonomies)
    page_rows += [
        make_listing_page(0, 2, page_no=1),
        page_rows[1] | {"payload": "<html>"},
    ]
    for _ in range(2):
        collection.restart(table(spark, "search_pages", page_rows), taxonomies)
    collected_df = read_stored(spark, collection.dated.path)
    assert (
        values(collected_df, "id") == [1, 2, 8] and len(collection.dated.writes()) == 3
    )

    restart = SearchRestart(spark, output)
    pages_df = table(spark, "search_pages", [*page_rows, make_listing_page(1, 2)])
    completed_df = restart.complete(
        restart.resume(collected_df, pages_df, choose_taxonomy(taxonomies))
    )
    detail_page = {
        "url": f"{SEARCH_HOST}/2",
        "html": f'<li class="{ENTRY_CLASS}">État bon</li>',
    }
    store_enriched(
        completed_df, table(spark, "detail_pages", [detail_page]), f"{output}/enriched"
    )
    enriched_df = read_stored(spark, f"{output}/enriched")
    assert values(enriched_df, "id", "is_current") == [
        (1, True),
        (2, False),
        (2, True),
        (8, True),
    ]
    result = search(
        enriched_df, SearchRequest({"condition": ["bon état"]}, fields=["category"])
    )
    assert values(result.items) == [(1, 2, "Sacs")]


def test_wide_export_matches_long_format(spark, tables):
    fields_by_item = defaultdict(dict)
    for page_id, pos, path, _, text, number in values(
        queries.search_flatten_long(spark, tables)
    ):
        if text or number is not None:
            fields_by_item[page_id, pos][path] = text
    brands = run_sql(
        tables, "SELECT brand_id, replace(catalog_link, '/', '') FROM brands"
    )
    slugs = dict(zip(*brands.to_pydict().values()))
    expected = [
        (
            *item_key,
            slugs[row["brand_id"]],
            row["id"],
            fields_by_item[item_key].get("name"),
            len(fields_by_item[item_key]),
        )
        for row in run_reference_query(tables, "search_category_collection")
        if slugs.get(row["brand_id"]) and (item_key := (row["page_id"], row["pos"]))
    ]
    exported_df = queries.search_category_export(spark, tables)
    columns = ["page_id", "pos", "brand_slug", "id", "name", "filled_count"]
    assert values(exported_df, *columns) == sorted(expected)


def test_export_overwrites_only_selected_brand_and_reports_missing_slugs(
    spark, output, taxonomies
):
    brands_df = table(
        spark,
        "brands",
        [
            {"brand_id": brand_id, "catalog_link": f"/b{brand_id}/"}
            for brand_id in (1, 2)
        ],
    )
    collection = CategoryCollection(spark, output)
    initial_rows = [
        make_category_page(0, brand_id, brand_id=brand_id) for brand_id in (1, 2, 3)
    ]
    rerun_rows = [
        make_category_page(0) | {"payload": make_items_payload(4, count=1, new="x")}
    ]
    for page_rows, predicate in (
        (initial_rows, None),
        (rerun_rows, col("brand_id") == 1),
    ):
        collection.collect_pages(
            table(spark, "search_pages", page_rows), taxonomies, dated=False
        )
        exports = collection.export(brands_df, dated=False, which=predicate)
    assert values(exports.read(), "brand_slug", "id", "new") == [
        ("b1", "4", "x"),
        ("b2", "2", None),
    ]
    assert values(collection.without_slug.read(), "brand_id", "count") == [(3, 1)]


def test_restart_excludes_other_brands(spark, output, taxonomies):
    restart = SearchRestart(spark, output)
    empty_snapshots_df = table(spark, "search_snapshots", [])
    for brand_id in (1, 2):
        page = make_category_page(0, 7, brand_id=brand_id, page_id=brand_id)
        pages_df = table(spark, "search_pages", [page])
        resumed_df = restart.resume(
            empty_snapshots_df, pages_df, choose_taxonomy(taxonomies)
        )
        assert values(resumed_df, "brand_id") == [brand_id]


def test_publish_is_idempotent(spark, output):
    brands_df = table(
        spark, "brands", [{"brand_id": 1, "catalog_link": "/une-marque/"}]
    )
    rows = [
        {"id": 1},
        {"id": 1},
        {"id": 2, "snapshot_date": date(2025, 1, 1)},
        {"brand_id": 9},
    ]
    store = SnapshotStore(spark, output)
    for _ in range(2):
        store.publish(table(spark, "search_snapshots", rows), brands_df)
    assert values(store.snapshots.read(), "id") == [1, 1, 2]
    assert values(store.load("une-marque", date(2025, 1, 1)), "id") == [2]
    assert values(store.quarantine.read(), "brand_id") == [9]


def test_search_applies_filters_sorting_pagination_and_projection(spark):
    rows = [
        {
            "id": listing_id,
            "name": "Robe" if listing_id else "Sac",
            "price_cents": 100 * listing_id,
            "country": "FR",
        }
        for listing_id in range(6)
    ]
    request = SearchRequest(
        filters={"country": ["FR"], "color": []},
        text="ROBE",
        facets=["country"],
        order="price_low_to_high",
        page_no=1,
        page_size=2,
        fields=["country"],
    )
    result = search(table(spark, "search_snapshots", rows), request)
    assert values(result.items) == [(3, 3, "FR"), (4, 4, "FR")]
    assert values(result.facets) == [("country", "FR", 5)]
    assert values(result.stats, "listing_count", "min", "max") == [(5, 100, 500)]


def test_sorted_export_is_written_in_rank_order(spark, data_dir, output):
    listings_df = current_listings(
        read_table(spark, data_dir, "search_snapshots"), ["created_at"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(sort_into_pages(listings_df), output)
    ranks = [int(row["sort_rank"]) for row in read_csv_rows(output)]
    assert ranks == list(range(1, listings_df.count() + 1))


def test_export_sort_sampling_does_not_recompute_shuffles(spark, data_dir):
    with patch(
        "friperie.search.browse.sort_into_pages", wraps=sort_into_pages
    ) as sort_spy:
        queries.recency_sorted_export(spark, data_dir)
    assert get_shuffled_columns(sort_spy.call_args.args[0]) == set()


def test_sorted_export_writes_current_listings_in_order_with_all_columns(
    spark, tmp_path
):
    next_day = NOON + timedelta(days=1)
    rows = [
        {
            "id": 1,
            "created_at": NOON,
            "name": "Robe",
            "snapshot_date": date(2025, 3, 10),
        },
        {"id": 1, "created_at": next_day, "name": "Robe longue"},
        {"id": 2, "created_at": None, "price_cents": 100},
        {"id": 2, "created_at": NOON, "price_cents": 90},
        *[{"id": 3, "created_at": None, "row_id": 4}] * 2,
        {"id": None, "created_at": next_day},
        {"id": 0, "created_at": next_day, "description": ""},
    ]
    source_dir = write_tables(tmp_path, {"search_snapshots": rows})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(queries.recency_sorted_export(spark, source_dir).inputFiles())
    saved_rows = make_arrow_table("search_snapshots", rows).to_pylist()
    assert [row for file in files for row in pq.read_table(file).to_pylist()] == [
        saved_rows[i] | {"sort_rank": rank, "page_no": 0}
        for rank, i in enumerate([7, 3, 0, 4], 1)
    ]


def test_csv_enrichment_preserves_data_columns(spark, tmp_path, output):
    csv_path = tmp_path / "brand.csv"
    csv_path.write_text(
        ",Unnamed: 0,id,link,name,ref. x\n0,0,1.0,/a,Robe,7\n1,1,2,/b,Sac,\n"
    )
    page = {
        "url": "https://host.example/a",
        "html": f'<li class="{ENTRY_CLASS}">État bon</li>',
    }
    pages_df = table(spark, "detail_pages", [page])
    export_enriched(spark, str(csv_path), pages_df, output, "https://host.example")
    assert sorted(
        (row["name"], row["url"], row["condition"]) for row in read_csv_rows(output)
    ) == [
        ("Robe", "https://host.example/a", "bon état"),
        ("Sac", "https://host.example/b", ""),
    ]
    assert list(read_csv_rows(output)[0]) == [
        "id",
        "link",
        "name",
        "ref. x",
        "url",
        "condition",
    ]
