"""Tests that source mixing follows earliest-deadline-first order and stays within one block of its targets."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from friperie.llm.mixing import mix_sources, mixture, tempered_weights, weight_table
from friperie.llm.queries import source_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    records,
    with_conflicting_columns,
)
from tests.support import values


def make_source_documents(spark, **sizes: int):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return documents(spark, [""] * len(sources), source=sources)


def collect_ordered_mixture(mixed_df) -> list[dict]:
    return records(mixed_df.filter("in_mixture"), "position")


def reference_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[str]:
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled, order = Counter(), []
    while True:
        eligible = [
            name
            for name in shares
            if math.floor(scheduled[name] / shares[name]) <= len(order)
        ]
        selected = min(
            eligible,
            key=lambda name: (math.ceil((scheduled[name] + 1) / shares[name]), name),
        )
        if scheduled[selected] == block_counts[selected]:
            return order
        scheduled[selected] += 1
        order.append(selected)


def max_share_deviation(order: list[str], shares: dict[str, float]) -> float:
    scheduled, max_deviation = Counter(), 0.0
    for slot_count, source in enumerate(order, 1):
        scheduled[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(scheduled[name] - slot_count * shares[name]) for name in shares),
        )
    return max_deviation


def test_order_matches_reference_schedule(spark):
    # Sorting by deadline alone would put the highest-weight source several blocks ahead of its target.
    weights = {"a": 43, "b": 7, "c": 5, **dict.fromkeys("defgh", 1)}
    sizes = {name: 7 * weight + 2 for name, weight in weights.items()}
    mixed_df = mix_sources(
        make_source_documents(spark, **sizes), weight_table(spark, weights), 2
    )
    rows = collect_ordered_mixture(mixed_df)
    order = list({row["slot"]: row["source"] for row in rows}.values())
    assert order == reference_schedule(
        weights, {name: (size + 1) // 2 for name, size in sizes.items()}
    )
    assert len(order) > 180
    assert (
        max_share_deviation(
            order, {name: weight / 60 for name, weight in weights.items()}
        )
        < 1
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert (
        len({row["position"] for row in rows})
        == len({row["doc_id"] for row in rows})
        == len(rows)
    )
    assert mixed_df.count() == sum(sizes.values())
    assert "Python" not in get_executed_plan(mixed_df)


def test_small_source_is_repeated_across_epochs(spark):
    weights = weight_table(spark, {"a": 0.5, "b": 0.5, "absent": 9})
    rows = collect_ordered_mixture(
        mix_sources(make_source_documents(spark, a=3, b=20), weights, 1, epochs=2)
    )
    assert [row["source"] for row in rows] == ["a", "b"] * 6
    assert Counter(row["doc_id"] for row in rows[::2]) == {0: 2, 1: 2, 2: 2}


def test_low_weight_sources_meet_target_share_and_unweighted_sources_are_excluded(
    spark,
):
    low_weights = dict.fromkeys("vwxy", 2)
    weights = weight_table(spark, {"a": 72, "zero": 0, **low_weights})
    mixed_df = mix_sources(
        make_source_documents(spark, a=72, zero=2, other=2, **low_weights), weights, 1
    )
    assert values(mixed_df.filter("not in_mixture"), "source") == [
        "other",
        "other",
        "zero",
        "zero",
    ]
    assert (
        sum(
            row["source"] in low_weights
            for row in collect_ordered_mixture(mixed_df)[:40]
        )
        == 4
    )


def test_source_with_tiny_share_is_included(spark):
    docs = make_source_documents(spark, a=20_000, b=19_992, rare=8)
    mixed_df = mix_sources(
        docs, weight_table(spark, {"a": 20_000, "b": 19_992, "rare": 8})
    )
    rare_rows = records(mixed_df.filter("source = 'rare'"))
    assert [row["in_mixture"] for row in rare_rows] == [True] * 8
    assert {(row["release"], row["deadline"]) for row in rare_rows} == {
        (0, 5_000),
        (5_000, 10_000),
    }


def test_rejects_weights_too_skewed_to_assign_positions(spark):
    with pytest.raises(ValueError, match="too uneven"):
        mix_sources(
            make_source_documents(spark, a=1, b=1),
            weight_table(spark, {"a": 1, "b": 1e-30}),
        )


def test_large_skewed_mixture_matches_exact_weights(spark):
    weights = {
        "big": 9_001,
        "one": 1,
        "two": 2,
        **{f"s{i}": 7 + 3 * i**2 for i in range(20)},
    }
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    rows = collect_ordered_mixture(
        mix_sources(
            make_source_documents(spark, **weights), weight_table(spark, weights), 1
        )
    )
    order = [row["source"] for row in rows]
    assert (
        len(order) == sum(weights.values()) and max_share_deviation(order, shares) < 1
    )
    assert order == reference_schedule(weights, weights)
    assert {row["source"]: row["target_share"] for row in rows} == pytest.approx(shares)


def test_preserves_all_documents_with_many_sources(spark):
    sizes = {"small": 8, **{f"s{i}": 15 for i in range(1_900)}}
    rows = collect_ordered_mixture(
        mix_sources(
            make_source_documents(spark, **sizes), weight_table(spark, sizes), 1
        )
    )
    assert [row["slot"] for row in rows] == list(range(sum(sizes.values())))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_blocks_far_past_mixture_cutoff_get_unique_slots(spark):
    weights = weight_table(spark, {"a": 0.7, "b": 0.299999999999, "c": 1e-12})
    rows = records(
        mix_sources(make_source_documents(spark, a=7, b=50, c=50), weights, 1)
    )
    assert len({row["slot"] for row in rows}) == 107
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert all(
        row["release"] == row["block"] * 10**12 for row in rows if row["source"] == "c"
    )


def test_tempering_downweights_only_large_sources(spark):
    weights = tempered_weights(make_source_documents(spark, a=100, b=8, c=8, d=8, e=1))
    assert values(weights) == [("a", 50), ("b", 8), ("c", 8), ("d", 8), ("e", 1)]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None, 1, 1, 2, 3, 4, 5, 6, 7],
        source=[None, "", "a"] * 3,
    )
    docs = with_conflicting_columns(docs, "slot", "position", "epoch", "weight")
    mixed_df = mixture(docs, tempered_weights(docs))
    assert mixed_df.columns == docs.columns and values(mixed_df) == values(docs)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_source_documents(spark), tempered_weights(make_source_documents(spark))
        ).collect()
        == []
    )


def test_source_mixture_query_meets_target_shares(spark, data_dir):
    rows = collect_ordered_mixture(source_mixture(spark, data_dir))
    order = list({row["slot"]: row["source"] for row in rows}.values())
    assert (
        max_share_deviation(order, {row["source"]: row["target_share"] for row in rows})
        < 1
    )
    assert len(order) == rows[-1]["slot"] + 1 > 200
