"""Tests for physical plan properties that keep jobs fast on large and skewed data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from friperie.catalog.collection import CatalogCollection, TargetedRun
from friperie.catalog.listings import current_listings
from friperie.operators.joins import join_lookup
from friperie.reports import available_queries
from friperie.search.collection import CategoryCollection
from friperie.sources.scratch import materialize
from friperie.sources.tables import read_table, read_tables, table_path
from tests.support import settings

QUERIES = available_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    "name, expected",
    [
        ("catalog_flatten", 0),
        ("search_flatten_long", 0),
        ("shop_envelope_normalize", 0),
        ("response_log_parse", 0),
        ("numeric_coercion_audit", 1),
        ("page_conditions", 1),
        ("comparable_query_strings", 1),
        ("facet_counts", 2),
        ("category_metrics", 2),
    ],
)
def test_shuffle_count(spark, data_dir, plan, name, expected):
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffles(plan(QUERIES[name](spark, data_dir))) == expected


@pytest.mark.parametrize(
    "name",
    [
        "hierarchy_filter",
        "catalog_request_plan",
        "category_outcome",
        "failed_request_recovery",
    ],
)
def test_no_cartesian_nested_loop_or_broadcast_joins(spark, data_dir, plan, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast", plan(QUERIES[name](spark, data_dir))
        )


def test_listings_are_partially_deduplicated_before_shuffle(spark, data_dir, plan):
    listings_df = read_table(spark, data_dir, "catalog_listings")
    _, before_shuffle = plan(current_listings(listings_df, ["title"])).split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(id)]" in before_shuffle
    assert (
        "<row_id:bigint,collected_at:timestamp_ntz,id:bigint,title:string>"
        in before_shuffle
    )


@pytest.mark.parametrize(
    "threshold, join", [("50k", "BroadcastHash"), ("100", "SortMerge")]
)
def test_join_strategy_uses_materialized_lookup_size(
    spark, data_dir, plan, threshold, join
):
    listings_df = read_table(spark, data_dir, "catalog_listings")
    lookup_df = materialize(
        listings_df.groupBy("brand_id").agg(F.max("title").alias("last_title")),
        "lookup",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert join in plan(join_lookup(listings_df, lookup_df, ["brand_id"]))


def test_flatten_avoids_shuffle_for_file_and_directory_inputs(
    spark, data_root, tmp_path, plan
):
    data_dir = str(data_root / "sf0.1")
    pages = pq.read_table(table_path(data_dir, "catalog_pages"))
    pq.write_to_dataset(pages, table_path(tmp_path, "catalog_pages"))
    for source_dir in (data_dir, str(tmp_path)):
        assert count_shuffles(plan(QUERIES["catalog_flatten"](spark, source_dir))) == 0


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.mark.parametrize(
    "job, payload_scans", [("delta", 2), ("full", 1), ("search", 1)]
)
def test_collection_pushes_down_brand_filter_and_avoids_page_id_join(
    spark, data_dir, output, write_plans, job, payload_scans
):
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        if job == "search":
            pages_df, taxonomy_df = read_tables(
                spark, data_dir, "search_pages", "search_taxonomy"
            )
            CategoryCollection(spark, output).collect_pages(
                pages_df.filter("brand_id = 101"), taxonomy_df
            )
        else:
            pages_df, taxonomy_df = read_tables(
                spark, data_dir, "catalog_pages", "catalog_taxonomy"
            )
            run = TargetedRun([101], "all", mode=job)
            CatalogCollection(spark, output).collect_pages(pages_df, taxonomy_df, run)
    plan_text = "\n".join(write_plans)
    scans = re.findall(r"FileScan.*payload#.*_pages\.parquet.*", plan_text)
    assert len(scans) == payload_scans and all(
        "EqualTo(brand_id,101)" in scan for scan in scans
    )
    assert not re.search(r"Join \[page_id", plan_text)
