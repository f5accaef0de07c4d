"""Tests comparing generic operators with brute force, on both code paths where applicable."""

import random
import statistics
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, sequence, when

from friperie.functions.expressions import sort_order
from friperie.operators import ranking
from friperie.operators.components import connected_components
from friperie.operators.effects import fit_effects
from friperie.operators.filters import matches_filters
from friperie.operators.joins import (
    join_lookup,
    cross_join_dimension,
    join_with_suffixes,
)
from friperie.operators.latest import keep_first, keep_latest
from friperie.operators.medians import exact_median
from friperie.operators.paging import mark_read_pages
from friperie.operators.sequences import (
    build_validity_periods,
    with_next,
    with_previous,
)
from friperie.operators.similarity import find_similar
from tests.support import settings, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def test_join_lookup_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000).alias("key")
    df = spark.range(0, 100_000, 1, 8).select("id", skewed_key)
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "keep, expected", [(keep_latest, "last"), (keep_first, "untimed")]
)
def test_deduplication_keeps_same_row_with_and_without_aggregates(
    spark, keep, expected
):
    rows = [
        (None, 2, 0, "tied"),
        (None, None, 9, "untimed"),
        (None, 2, 1, "last"),
        (1, 0, 0, None),
    ]
    df = spark.createDataFrame(rows, "key int, at int, serial int, value string")
    args = df, ["key"], ["at", "serial"], ["value"]
    assert values(keep(*args)) == [(None, expected), (1, None)]
    assert values(keep(*args, n=F.count("*"))) == [(None, expected, 3), (1, None, 1)]


def test_join_with_suffixes_matches_null_keys_only_when_null_safe(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "id int, state string")
    right = spark.createDataFrame(
        [(1, "A"), (1, "B"), (None, "C")], "id int, state string"
    )
    non_null_matches = [(1, "a", "A"), (1, "a", "B")]
    assert (
        values(join_with_suffixes(left, right, ["id"]), "id", "state_x", "state_y")
        == non_null_matches
    )
    assert values(join_with_suffixes(left, right, ["id"], True)) == [
        (None, "b", "C"),
        *non_null_matches,
    ]


@pytest.mark.parametrize("max_inline_rows", [100, 2])
def test_cross_join_dimension_returns_cartesian_product(spark, max_inline_rows):
    joined_df = cross_join_dimension(
        spark.range(3), spark.range(7).toDF("entry"), max_inline_rows
    )
    assert values(joined_df, "id", "entry") == list(product(range(3), range(7)))


def test_empty_filters_match_all_rows(spark):
    df = spark.createDataFrame(
        [("Robe", "S"), (None, None)], "title string, size string"
    )
    assert df.filter(matches_filters({"size": []}, "")).count() == 2
    assert df.filter(matches_filters({"size": ["S"]}, "ROB")).count() == 1


def test_ranking_and_pagination_use_global_order_across_partitions(
    spark, dice, monkeypatch
):
    scores = [
        (dice.choice([1, 1, 1, dice.randrange(99)]), row_id) for row_id in range(500)
    ]
    expected = [
        (rank, row_id)
        for rank, (_, row_id) in enumerate(sorted(scores, reverse=True), start=1)
    ]
    df = spark.createDataFrame(scores, "score int, id int")
    sort_keys = ["score", "id"]
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = ranking.with_rank(
            df, sort_order(sort_keys, descending=True), "sort_rank"
        )
        assert values(ranked_df, "sort_rank", "id") == expected
        assert (
            values(ranking.paginate(df, sort_keys, 40, 20), "sort_rank", "id")
            == expected[40:60]
        )
        monkeypatch.setattr(ranking, "MAX_TOP_ROWS", 10)
        assert (
            values(ranking.paginate(df, sort_keys, 490, 20), "sort_rank", "id")
            == expected[490:]
        )


@pytest.mark.parametrize("limit", [3, 1_001])
def test_top_per_group(spark, limit):
    df = spark.range(3_000).withColumn("key", (col("id") < 2).cast("int"))
    top_df = ranking.top_per_group(df, ["key"], [desc("id")], limit, "rank")
    expected = [(0, rank, 3_000 - rank) for rank in range(1, limit + 1)] + [
        (1, 1, 1),
        (1, 2, 0),
    ]
    assert values(top_df, "key", "rank", "id") == expected


def test_balanced_buckets_match_numpy_array_split(spark):
    sizes = [1, 2, 3, 7, 8, 400]
    df = spark.createDataFrame(
        [(n, i) for n in sizes for i in range(n)], "size int, at int"
    )
    expected = [
        (size, i, bucket, position)
        for size in sizes
        for bucket, indices in enumerate(np.array_split(range(size), 3), start=1)
        for position, i in enumerate(indices)
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert (
            values(ranking.assign_balanced_buckets(df, ["size"], ["at"], 3)) == expected
        )


@pytest.mark.parametrize("max_pages", [None, 4])
def test_scans_stop_at_gaps_failures_and_final_pages(spark, max_pages):
    # Page status codes: u = usable, f = usable and final, x = unusable, - = missing
    scans = ["".join(statuses) for statuses in product("ufx-", repeat=4)]
    page_rows = [
        (scan, i + 1, status)
        for scan in scans
        for i, status in enumerate(scan)
        if status != "-"
    ]
    pages = spark.createDataFrame(page_rows, "scan string, page_no int, kind string")
    status = col("kind")
    marked_df = mark_read_pages(
        pages, ["scan"], status != "x", status == "f", 1, max_pages
    )
    expected = [
        (scan, page_no)
        for scan, page_no, status in page_rows
        if status != "x" and set(scan[: page_no - 1]) <= {"u"}
    ]
    assert values(marked_df.filter("is_read"), "scan", "page_no") == sorted(expected)


@pytest.mark.parametrize("max_distinct", [1_000_000, 0])
def test_exact_median(spark, dice, max_distinct):
    def sample_value() -> float:
        return dice.choice(
            [0.0, 5.0, 5.0001, -3.0, dice.uniform(-1e9, 1e9), dice.random()]
        )

    groups = {
        size or None: [sample_value() for _ in range(size or 600)] for size in range(12)
    }
    rows = [
        (key, number) for key, numbers in groups.items() for number in [*numbers, None]
    ]
    result_df = exact_median(
        spark.createDataFrame(rows, "k int, v double"), ["k"], "v", max_distinct
    )
    expected = {
        key: (len(numbers), statistics.median(numbers))
        for key, numbers in groups.items()
    }
    assert {
        key: (count, median) for key, count, median in values(result_df)
    } == expected


def test_previous_and_next_values_skip_all_null_blocks(spark, dice):
    rows = [
        (key, ts, dice.choice([None, None, None, ts]))
        for key in range(4)
        for ts in range(40)
    ]
    expected = []
    for key, ts, _ in rows:
        non_null_values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        previous_value = max(
            (value for value in non_null_values if value < ts), default=None
        )
        next_value = min(
            (value for value in non_null_values if value > ts), default=None
        )
        expected.append((key, ts, previous_value, next_value))
    df = spark.createDataFrame(rows, "key int, at int, value int")
    window_args = ["key"], ["at"], floor(col("at") / 3), "value"
    result_df = with_next(
        with_previous(df, *window_args, "previous"), *window_args, "next"
    )
    assert values(result_df, "key", "at", "previous", "next") == expected


@pytest.mark.parametrize(
    "block_size, max_window_rows", [(1, 0), (4, 0), (1_000, 0), (4, 100)]
)
def test_validity_periods_are_independent_of_block_size(
    spark, dice, block_size, max_window_rows
):
    rows = [
        (key, ts, dice.choice([None, 1, 1, 2]))
        for key in range(5)
        for ts in range(key * 20)
    ]
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, version, run[0][2], run[0][1], end_time, len(run)))
    superseded_rows = [(key, ts, 99, 0) for key, ts, _ in rows]
    input_rows = [(*row, 1) for row in rows] + superseded_rows
    df = spark.createDataFrame(input_rows, "key int, at int, price int, serial int")
    block = floor(col("at") / block_size)
    periods = build_validity_periods(
        df, "key", ("at", "serial"), block, ["price"], max_window_rows
    )
    assert values(periods) == expected


def test_long_chain_forms_single_connected_component(spark):
    chain = spark.range(30_000).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    assert values(
        connected_components(chain).groupBy("component").count(), "count"
    ) == [30_001]


def test_connected_components_on_chain_and_star_graphs(spark, dice):
    ascending = list(range(600))
    shuffled = dice.sample(range(1_000, 1_300), 300)
    star = list(range(2_000, 4_000))
    edges = [*zip(ascending, ascending[1:]), *zip(shuffled, shuffled[1:])]
    edges += [(node, star[-1]) for node in star]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in values(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [ascending, sorted(shuffled), star]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_find_similar_returns_one_match_per_qualifying_row(spark, dice, threshold):
    vocabulary = [f"w{i}" for i in range(45)]
    base_texts = [
        dice.sample(vocabulary, size) for size in [*range(15), 20, 30] for _ in range(2)
    ]

    def generate_variants() -> list[tuple]:
        variants = [
            words[dice.randrange(4) :] + dice.sample(vocabulary, dice.randrange(3))
            for words in base_texts * 5
        ]
        return [
            (row_id, dice.randrange(2), words) for row_id, words in enumerate(variants)
        ]

    left = generate_variants()
    right = generate_variants()
    qualifying_pairs = {
        (left_id, left_block, right_id): similarity
        for (left_id, left_block, left_words), (
            right_id,
            right_block,
            right_words,
        ) in product(left, right)
        if left_block == right_block and left_words
        if (
            similarity := len({*left_words} & {*right_words})
            / len({*left_words, *right_words})
        )
        >= threshold
    }
    schema = "id long, block int, words array<string>"
    input_dfs = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    actual = values(
        find_similar(*input_dfs, threshold), "id", "block", "partner_id", "similarity"
    )
    assert [row[0] for row in actual] == sorted(
        {left_id for left_id, _, _ in qualifying_pairs}
    )
    assert all(qualifying_pairs[row[:3]] == row[3] for row in actual)


def test_find_similar_does_not_truncate_long_texts(spark):
    def make_text_df(row_id: int, first_token: int):
        tokens = sequence(lit(first_token), lit(first_token + 39_999)).cast(
            "array<string>"
        )
        return spark.range(row_id, row_id + 1).withColumns(
            {"block": lit(0), "words": tokens}
        )

    result_df = find_similar(
        make_text_df(1, 0), make_text_df(2, 6_000).union(make_text_df(3, 4_000)), 0.75
    )
    assert values(result_df, "id", "partner_id", "similarity") == [
        (1, 3, 36_000 / 44_000)
    ]


def test_fit_effects_matches_dense_least_squares(spark, dice):
    connected_cells = [
        cell for cell in product(range(8), range(3), range(3)) if dice.random() < 0.9
    ]
    levels = connected_cells + [(20, 9, 9), (21, 9, 9), (21, 8, 9)]
    cells = [(*cell, dice.randint(1, 3), dice.gauss(4, 1)) for cell in levels]
    columns = sorted(
        {(factor, level) for cell in levels for factor, level in enumerate(cell)}
    )
    design_matrix = np.array(
        [[cell[factor] == level for factor, level in columns] for cell in levels], float
    )
    sqrt_weights = np.sqrt([cell[3] for cell in cells])
    means = np.array([cell[4] for cell in cells])
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix * sqrt_weights[:, None], means * sqrt_weights)[
            0
        ]
    )

    df = spark.createDataFrame(cells, "a int, b int, c int, weight long, mean double")
    actual = values(fit_effects(df, "a", ["b", "c"]), "a", "b", "c", "fitted")
    fitted = {row[:3]: row[3] for row in actual}
    assert fitted == pytest.approx(dict(zip(levels, expected)), abs=1e-8)


def test_fit_effects_handles_high_cardinality_factors(spark, dice):
    effects = [[dice.gauss(0, 1) for _ in range(size)] for size in (5, 2_500, 3)]
    levels = {
        (dice.randrange(5), b, dice.randrange(3))
        for b in range(2_500)
        for _ in range(3)
    }
    expected = {
        cell: sum(effect[level] for effect, level in zip(effects, cell))
        for cell in levels
    }
    cells = [(*cell, 1, mean) for cell, mean in expected.items()]
    df = spark.createDataFrame(cells, "a int, b int, c int, weight long, mean double")
    actual = values(fit_effects(df, "a", ["b", "c"]), "a", "b", "c", "fitted")
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-8)
