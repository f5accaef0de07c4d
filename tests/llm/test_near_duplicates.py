"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from friperie.duckdb_sql import load_sql
from friperie.llm.batches import unpack
from friperie.llm.linking import build_spanning_edges
from friperie.llm.near_duplicates import find_duplicate_groups, drop_near_duplicates
from friperie.llm.odd_sketches import Sketcher, hamming_distance
from friperie.llm.queries import near_duplicate_groups
from friperie.operators.components import connected_components
from friperie.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    tokenize_lowercase,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_lowercase(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_shingled_text(prefix: str, start: int, shingle_count: int) -> str:
    return " ".join(f"{prefix}-{i}" for i in range(start, start + shingle_count + 4))


def test_sketches_estimate_high_similarity_within_tolerance():
    sketcher = Sketcher()
    for shift, tolerance in [(0, 0), (7, 0.02), (20, 0.04)]:
        texts = [
            make_shingled_text(str(pair), start, 140)
            for pair in range(300)
            for start in (0, shift)
        ]
        sketches = unpack(sketcher.describe(pa.array(texts))["sketch"], np.uint64)[0]
        distances = hamming_distance(*sketches.reshape(300, 2, -1).swapaxes(0, 1))
        errors = sketcher.estimate(distances) - (140 - shift) / (140 + shift)
        assert abs(errors.mean()) <= tolerance / 4 and errors.std() <= tolerance + 0.002
        assert distances.max() <= sketcher.max_distance()


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    chain = [
        make_shingled_text("chain", start, 140)
        for start in (60, 20, 100, 0, 80, 40, 121)
    ]
    boundary_texts = [
        make_shingled_text(str(pair), start, 7)
        for pair in range(40)
        for start in (0, 1 + pair % 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    expected = brute_force_deduplicate(texts)
    assert values(find_duplicate_groups(documents(spark, texts))) == expected
    assert len({expected[texts.index(text)][2] for text in chain}) == 2


def test_group_spanning_many_tiles_matches_brute_force(spark):
    generator = TextGenerator(1)
    original = generator.article(6)
    variants = [
        generator.edited(original, generator.randrange(1, 7)) for _ in range(150)
    ]
    texts = (
        variants
        + [generator.edited(text, 2) for text in variants[:60]]
        + [original] * 100
    )
    generator.shuffle(texts)
    expected = brute_force_deduplicate(texts)
    assert (
        values(find_duplicate_groups(documents(spark, texts), tile_bytes=100_000))
        == expected
    )
    assert 10 < sum(is_representative for *_, is_representative in expected) < 100


@pytest.mark.parametrize(
    "groups, tile_bytes", [(1, 100_000), (5, 100_000), (5, 10_000_000)]
)
def test_edge_count_scales_with_nodes_not_candidate_pairs(spark, groups, tile_bytes):
    # Four clusters of 100 duplicates: the first contains the hub, the second is similar to the first,
    # the third is similar only to the second, and the fourth is isolated.
    texts = [
        make_shingled_text("family", start, 140) for start in (0, 25, 50, 500)
    ] * 100
    sketches = Sketcher().describe(pa.array(texts))["sketch"]
    members = spark.createDataFrame(
        pa.table({"node": range(400), "sketch": sketches})
    ).select(
        "*",
        explode(sequence(lit(1), lit(groups))).alias("group"),
        (-col("node")).alias("centrality"),
        lit(b"").alias("shingles"),
    )
    edges = materialize(build_spanning_edges(members, Sketcher(), tile_bytes), "edges")
    assert edges.count() < 450
    components = connected_components(edges).groupBy("component")
    assert values(components.agg(F.min("node"), count("*")).drop("component")) == [
        (0, 300),
        (3, 100),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "a b", "A  B", None, None, "c", "a b"]
    ids = [5, 5, 6, 7, 8, -(2**63), None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "node", "n_shingles"
    )
    groups = find_duplicate_groups(docs)
    deduplicated_df = drop_near_duplicates(docs, groups)
    assert values(groups, "component_id") == [None, -(2**63), 5, 5, 5, 7, 8]
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, -(2**63), 5, 7, 8]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        Sketcher(percent=0)


def test_near_duplicate_groups_query_matches_duckdb(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql("near_duplicate_groups")).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, data_dir).toArrow(), expected)
