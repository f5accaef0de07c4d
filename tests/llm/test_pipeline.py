"""Tests that each pipeline stage is applied and clean documents are retained.

The texts, toxic word and benchmark question are synthetic test data.
"""

from collections import Counter

import pytest

import corpus_pipeline
from friperie.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import values

TOXIC = range(200, 240)
COPIES = range(240, 260)
LEAKS = range(260, 265)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    generator = TextGenerator(1)
    question, texts = generator.sentence(20), [generator.article() for _ in range(200)]
    texts += [generator.edited(generator.article(), 4, ["gronk"]) for _ in TOXIC]
    texts += [generator.edited(texts[doc_id % 10], doc_id % 2) for doc_id in COPIES]
    texts += (
        [f"{generator.article()} {question}" for _ in LEAKS]
        + EDGE_CASE_TEXTS[:4]
        + EDGE_CASE_TEXTS[5:]
    )
    sources = [
        ["a", None, "hot", "hot", "hot", "hot"][doc_id % 6]
        for doc_id in range(len(texts))
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, source=sources), "score", "kept", "position"
    )
    label_rows = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(50, 235)]
    tables = {
        "documents": docs.union(docs.filter("doc_id = 20")),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, question), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs
        docs = materialize(stage(spark, docs, folder), name)
        removed_ids[name] = sorted(
            Counter(values(previous_df, "doc_id")) - Counter(values(docs, "doc_id"))
        )
        assert docs.columns == original_df.columns
    assert removed_ids["toxicity"] == list(TOXIC)
    assert removed_ids["near_dedup"] == [20, *COPIES]
    assert removed_ids["decontamination"] == list(LEAKS)
    assert set(values(docs)) <= set(values(original_df))

    sharded_rows = records(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert [row["doc_id"] for row in sharded_rows] == values(docs, "doc_id")
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == len(
        sharded_rows
    )
    hot_share = sum(row["source"] == "hot" for row in sharded_rows) / len(sharded_rows)
    assert hot_share == pytest.approx(2**0.5 / (1 + 2**0.5), abs=0.03)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        documents(spark, []).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and result.columns[-2:] == ["shard", "slot"]
