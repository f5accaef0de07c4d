"""Tests for importing raw collector files as input tables. All test files are synthetic."""

import json
import os
from datetime import date, datetime, timezone
from pathlib import Path

import pandas as pd
import pytest

from friperie.catalog.queries import catalog_delta_collection
from friperie.cli import main
from friperie.sources.tables import read_table
from friperie.streaming.catalog_pages import CatalogIngest
from tests.support import NOON, make_items_payload, values


@pytest.fixture
def imported(spark, tmp_path, output):
    """Return a helper that writes files with a noon mtime and imports them via the CLI."""

    def import_files(table_name: str, files: dict[str, str], *options: str):
        source_dir = tmp_path / f"{table_name} + é"
        source_dir.mkdir()
        for name, content in files.items():
            path = Path(source_dir, name)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content, encoding="utf-8")
            os.utime(path, (0, NOON.replace(tzinfo=timezone.utc).timestamp()))
        main(
            [
                "import-files",
                table_name,
                "--data",
                str(source_dir),
                "--output",
                output,
                *options,
            ],
            spark,
        )
        return read_table(spark, output, table_name)

    return import_files


def to_csv(**columns) -> str:
    return pd.DataFrame(columns).to_csv()


def test_delta_collection_reads_imported_tables(spark, imported, output):
    responses = {
        "7/10/20250303_115958_p1.json": make_items_payload(6, 5),
        "7/10/20250303_120001_p2.json": make_items_payload(4, 3),
        "7/10/20250303_120003_p3.json": make_items_payload(2, 1),
        "7/10/20250304_120000_p1.json": make_items_payload(8, 6),
        "7/10/20250304_120000_p2.json": make_items_payload(5, 4),
        "7/10/notes.json": "{}",
    }
    pages = imported("catalog_pages", responses)
    assert values(pages.groupBy("run_id").count(), "count") == [2, 3]

    state_json = json.dumps(
        {"last_seen_item_id": 4, "updated_at": "2025-03-01T08:00:00.5"}
    )
    state_df = imported(
        "feed_state",
        {"7_10.json": state_json, "7_20.json": "{", "other.json": state_json},
    )
    updated_at = datetime(2025, 3, 1, 8, 0, 0, 500_000)
    assert values(state_df) == [(7, 10, 4, updated_at), (7, 20, None, NOON)]

    taxonomy_csv = to_csv(
        category_id=[20, None, 10], category_name=["Sac", "Divers", "Robe"]
    )
    taxonomy_df = imported("catalog_taxonomy", {"taxonomy.csv": taxonomy_csv})
    assert [row[1:] for row in values(taxonomy_df)] == [
        (20, "Sac"),
        (None, "Divers"),
        (10, "Robe"),
    ]

    assert values(catalog_delta_collection(spark, output), "id") == [3, 4, 5, 6, 6, 8]


def test_stream_ingests_each_raw_response_file_once(spark, imported, tmp_path, output):
    imported("catalog_taxonomy", {"taxonomy.csv": to_csv(category_id=[10])})
    raw_dir = tmp_path / "raw"
    sink_dir = str(tmp_path / "live")
    (raw_dir / "7" / "10").mkdir(parents=True)
    for timestamp, ids in [("20250303_120000", [2, 1]), ("20250304_120000", [3, 2])]:
        (raw_dir / "7" / "10" / f"{timestamp}_p1.json").write_text(
            make_items_payload(*ids)
        )
        path_args = [
            "--responses",
            str(raw_dir),
            "--data",
            output,
            "--output",
            sink_dir,
        ]
        main(["stream", "ingest", *path_args], spark)
    job = CatalogIngest(spark, sink_dir)
    assert values(job.listings.read(), "id", "page_count") == [(1, 1), (2, 2), (3, 1)]
    assert values(job.state.read(), "brand_id", "last_seen_item_id") == [(7, 3)]


def test_walk_option_leaves_category_argument_null(imported):
    pages = imported("catalog_pages", {"7/10/20250303_120000_p2.json": "{}"}, "--walk")
    assert values(pages, "page_no", "fetched_at", "cats_arg") == [(2, NOON, None)]


def test_imports_only_longest_checkpoint_per_brand_in_row_order(imported):
    checkpoints = {
        "7_9.csv": to_csv(id=[3], category_id=[10]),
        "7_10.csv": to_csv(
            id=[3, None, 1], category_id=[10, 10, 20], promoted=[True, False, None]
        ),
        "8_1.csv": to_csv(category_id=[30], id=[2**53 + 1]),
        "summary.csv": to_csv(total=[4]),
    }
    listings = imported("catalog_listings", checkpoints)
    actual = values(listings, "brand_id", "row_id", "id", "promoted")
    expected = [(7, 3, True), (7, None, False), (7, 1, None), (8, 2**53 + 1, None)]
    assert [(brand_id, *rest) for brand_id, _, *rest in actual] == expected
    assert set(values(listings, "collected_at")) == {NOON}


def test_directory_without_checkpoints_imports_as_empty_table(imported):
    assert imported("catalog_listings", {}).isEmpty()


def test_search_file_kind_is_inferred_from_path(imported, caplog):
    imported(
        "brands", {"brands.csv": to_csv(brand_id=[7], catalog_link=["/une-marque/"])}
    )
    files = {
        "weekly/une-marque/2025-02-03.csv": to_csv(id=[1], colors_all_0_name=["noir"]),
        "une-marque_full.csv": to_csv(id=[2], createdAt=["2025-03-03T12:00:00Z"]),
        "drafts/une-marque.csv": to_csv(
            id=[3], parent_category=["Robes"], brand_id=[99]
        ),
        "inconnue.csv": to_csv(id=[4]),
    }
    snapshots = imported("search_snapshots", files)
    assert values(
        snapshots, "id", "file_kind", "snapshot_date", "color", "created_at", "category"
    ) == [
        (1, "dated", date(2025, 2, 3), "noir", None, None),
        (2, "full", NOON.date(), None, NOON, None),
        (3, "progress", NOON.date(), None, None, "Robes"),
    ]
    assert values(snapshots, "brand_id") == [7, 7, 7]
    assert "skipping 1 files" in caplog.text


def test_search_taxonomy_name_is_inferred_from_file_name(imported):
    files = {
        "tree.csv": to_csv(category_id=[221, None]),
        "tree_macro.csv": to_csv(universe_id=[1]),
    }
    rows = values(
        imported("search_taxonomy", files), "taxonomy", "universe_id", "category_id"
    )
    assert rows == [("full", None, None), ("full", None, "221.0"), ("macro", 1, None)]
