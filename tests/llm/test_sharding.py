"""Tests that shards match the published jump consistent hash algorithm and slots are contiguous."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from friperie.llm.queries import document_shards
from friperie.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    records,
    with_conflicting_columns,
)
from tests.support import evaluate, settings, values


def reference_jump_hash(state: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        state = (state * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual = evaluate(spark, jump_hash(col("value"), shards), seeds, "bigint")
    assert actual == [reference_jump_hash(seed, shards) for seed in seeds]


def test_adding_shards_moves_minimal_rows_to_new_shards_only(spark):
    moved_counts = Counter(
        values(find_moved_rows(spark.range(20_000), 8, 10, key="id"), "new_shard")
    )
    assert moved_counts == {
        8: pytest.approx(2_000, rel=0.08),
        9: pytest.approx(2_000, rel=0.08),
    }


def test_slots_are_independent_of_partitioning(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        multi_partition_rows = values(
            assign_shards(spark.range(0, 3_000, 1, 7), 5, key="id")
        )
    assert multi_partition_rows == values(
        assign_shards(spark.range(0, 3_000, 1, 1), 5, key="id")
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    ids = [None, None, 4, 4, 4, 2**63 - 1, -5, 6, 7]
    rows = records(
        assign_shards(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, ids), "slot"), 3
        )
    )
    assert_contiguous_slots(rows)
    assert Counter(row["text"] for row in rows) == Counter(EDGE_CASE_TEXTS)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(set(ids))
    assert {(row["count"], row["a.b"]) for row in rows} == {("mine", "mine")}
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_written_shards_preserve_input_order(spark, tmp_path, output):
    spark.range(0, 2_000, 1, 12).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    write_shards(assign_shards(df, 2, key="id", keep_order=True), output)
    shards = [pq.read_table(f"{output}/shard={shard}").to_pydict() for shard in (0, 1)]
    assert sorted(shards[0]["id"] + shards[1]["id"]) == list(range(2_000))
    for shard in shards:
        assert shard["id"] == sorted(shard["id"]) and shard["slot"] == list(
            range(len(shard["id"]))
        )


def test_document_shards_query_builds_manifest(spark, tmp_path):
    documents(spark, [None, "", "é", "123456789"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest = document_shards(spark, str(tmp_path))
    rows = records(manifest)
    assert_contiguous_slots(rows)
    assert [row["size"] for row in rows] == [1, 1, 3, 10]
    assert [row["text_crc32"] for row in rows] == [0, 0, 0x0E048D3E, 0xCBF43926]
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert "Python" not in get_executed_plan(
        manifest
    ) and "SinglePartition" not in get_executed_plan(manifest)
