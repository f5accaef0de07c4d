"""Tests that streaming results do not depend on arrival order, batch sizes, restarts or replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from friperie.duckdb_sql import load_sql
from friperie.sources.tables import read_tables, stream_table, table_path
from friperie.streaming.catalog_pages import CatalogIngest, PriceDropAlerts
from friperie.streaming.error_episodes import ErrorEpisodes, errors_to_episodes
from friperie.streaming.queries import stream_listing_dedupe
from friperie.streaming.search_listings import ConditionEnrichment, SoldListings
from friperie.streaming.shop_stock import ShopStock
from friperie.streaming.sightings import DailyPrices, DailyListingDeduplication
from tests.support import (
    NOON,
    make_arrow_table,
    assert_same_rows,
    make_items_payload,
    run_sql,
    settings,
    table,
    values,
)

NUM_DELIVERIES = 3


class LandingZone:
    """A streaming source directory that receives files one at a time."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, str(folder)

    def deliver(self, table_name: str, arrow_table) -> None:
        table_dir = Path(table_path(self.folder, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def stream(self, table_name: str):
        return stream_table(self.spark, self.folder, table_name, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since each has a state store that every micro-batch must commit."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally(
    spark, landing, source_dir, output, job_class, streaming_tables, static_tables
):
    """Deliver the rows in random order, with a restart and a replayed batch between deliveries."""
    for delivery in range(NUM_DELIVERIES):
        for table_name in streaming_tables:
            arrow_table = pq.read_table(table_path(source_dir, table_name))
            indices = random.Random(3).sample(range(len(arrow_table)), len(arrow_table))
            landing.deliver(
                table_name, arrow_table.take(indices[delivery::NUM_DELIVERIES])
            )
        if delivery:
            delete_last_commit(output)
        job = job_class(spark, output)
        inputs = [
            *map(landing.stream, streaming_tables),
            *read_tables(spark, source_dir, *static_tables),
        ]
        job.start(*inputs).awaitTermination()
    return job


JOBS = {
    "stream_catalog_ingest": (
        CatalogIngest,
        ["catalog_pages"],
        ["catalog_taxonomy"],
        "listings",
    ),
    "stream_price_drops": (
        PriceDropAlerts,
        ["catalog_pages"],
        ["catalog_listings"],
        None,
    ),
    "stream_daily_prices": (DailyPrices, ["catalog_listings"], [], "summary"),
    "stream_sold_listings": (SoldListings, ["search_snapshots"], [], "sales"),
    "stream_error_episodes": (ErrorEpisodes, ["response_logs"], [], None),
    "stream_shop_stock": (ShopStock, ["shop_history_pages"], ["brands"], "stock"),
    "stream_condition_enrichment": (
        ConditionEnrichment,
        ["search_snapshots", "detail_pages"],
        [],
        "listings",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_incremental_result_matches_single_batch(
    spark, landing, rough_dir, output, name
):
    *job_and_inputs, result_attr = JOBS[name]
    job = run_incrementally(spark, landing, rough_dir, output, *job_and_inputs)
    stored_df = getattr(job, result_attr).read() if result_attr else job.read()
    expected = run_sql(rough_dir, load_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(stored_df.select(expected.column_names).toArrow(), expected)


def assert_one_row_per_day(deduplicated_df, data_dir: str) -> None:
    columns = "brand_id, id, collected_at::DATE, row_id, category_id, price_amount"
    listings = run_sql(
        data_dir, f"SELECT {columns} FROM catalog_listings WHERE id IS NOT NULL"
    )
    source_rows = [tuple(row.values()) for row in listings.to_pylist()]
    assert [row[:3] for row in values(deduplicated_df)] == sorted(
        {row[:3] for row in source_rows}
    )
    assert set(map(repr, values(deduplicated_df))) <= set(map(repr, source_rows))


def test_deduplicates_listings_in_single_batch(spark, tables):
    assert_one_row_per_day(stream_listing_dedupe(spark, tables), tables)


def test_deduplicates_listings_across_batches(spark, landing, rough_dir, output):
    job = run_incrementally(
        spark,
        landing,
        rough_dir,
        output,
        DailyListingDeduplication,
        ["catalog_listings"],
        [],
    )
    assert_one_row_per_day(job.read(), rough_dir)


def test_watermark_drops_late_rows_and_evicts_old_state(spark, landing, output):
    for listing_id, day in enumerate([0, 10, 10, 0, 9]):
        row = {"id": listing_id, "collected_at": NOON + timedelta(days=day)}
        landing.deliver("catalog_listings", make_arrow_table("catalog_listings", [row]))
        job = DailyListingDeduplication(spark, output)
        query = job.start(landing.stream("catalog_listings"), lateness="3 days")
        query.awaitTermination()
    assert values(job.read(), "id") == [0, 1, 2, 4]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_ingest_preserves_state_and_quarantine_across_late_and_replayed_batches(
    spark, output
):
    taxonomy_df = table(spark, "catalog_taxonomy", [{"category_id": 10}])
    # The second payload is deliberately malformed.
    on_time_df = table(
        spark,
        "catalog_pages",
        [{"payload": make_items_payload(9, 8)}, {"payload": "{"}],
    )
    late_rows = [
        {
            "page_id": 5,
            "fetched_at": NOON - timedelta(days=1),
            "payload": make_items_payload(8),
        }
    ]
    job = CatalogIngest(spark, output)
    job.apply(on_time_df, taxonomy_df, "batch-0")
    job.apply(on_time_df, taxonomy_df, "batch-0")
    job.apply(table(spark, "catalog_pages", late_rows), taxonomy_df, "batch-1")
    assert values(job.state.read(), "last_seen_item_id", "updated_at") == [(9, NOON)]
    assert values(job.listings.read(), "id", "page_count") == [(8, 2), (9, 1)]
    assert values(job.quarantine.read(), "reason", "payload") == [("corrupt", "{")]


def test_late_log_merges_episodes_across_midnight_without_rewriting_others(
    spark, output
):
    job = ErrorEpisodes(spark, output)
    midnight = 10 * 86_400
    for batch_id, timestamps in enumerate(
        [[5, midnight - 250, midnight + 250], [midnight + 10]]
    ):
        logs_df = table(
            spark,
            "response_logs",
            [{"file_path": f"a/x_500_{timestamp}.log"} for timestamp in timestamps],
        )
        job.apply(errors_to_episodes(logs_df), f"batch-{batch_id}")
    assert values(job.read(), "log_count") == [1, 3]
    assert values(job.episodes.read_write("batch-1"), "log_count") == [3, 3]


def test_shop_stock_reflects_latest_complete_run(spark, output):
    brands_df = table(
        spark,
        "brands",
        [{"brand_id": 1, "brand_name": "a", "shop_domain": "a.example"}],
    )
    job = ShopStock(spark, output)
    full_page = '[{"choices": [{"id": 2}]}, {}]'
    steps = [
        ({"payload": '[{"choices": [{"id": 1}]}]'}, [1]),
        ({"run_id": 2, "payload": full_page}, [1]),
        ({"run_id": 2, "page_no": 1, "payload": "[]"}, [2]),
        ({"run_id": 2, "page_no": 1, "http_status": 502}, [1]),
        ({"run_id": 3, "payload": "[]"}, []),
    ]
    for batch_id, (page, expected_ids) in enumerate(steps):
        pages_df = table(
            spark,
            "shop_history_pages",
            [page | {"page_id": batch_id, "brand_name": "A"}],
        )
        job.apply(pages_df, brands_df, f"batch-{batch_id}")
        assert values(job.stock.read(), "article_id") == expected_ids
