"""Tests that the language models are normalized and detect held-out toxic texts. The insults are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from friperie.llm.hash_table import HashTable
from friperie.llm.queries import toxicity_scores
from friperie.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from friperie.llm.words import combine_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    records,
    stored,
    with_conflicting_columns,
)
from tests.support import values

INSULTS = [
    "gronk",
    "Gronk!",
    *(f"splurg{suffix}" for suffix in "a e i o u an en in on un".split()),
]
LABEL_SCHEMA = "doc_id long, toxic int"
DUPLICATED_ARTICLE = TextGenerator(7).article()


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    toxic_texts = [generator.edited(generator.article(), 3, INSULTS) for _ in range(60)]
    toxic_texts += [generator.edited(DUPLICATED_ARTICLE, 1, INSULTS) for _ in range(40)]
    texts = toxic_texts + [generator.article() for _ in range(400)] + EDGE_CASE_TEXTS
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    labels = spark.createDataFrame(
        [*label_rows, *label_rows[:5], (None, 1), (3, None), (10**6, 1)], LABEL_SCHEMA
    )
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts), "label", "toxic"), labels
    )


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    unigrams = HashTable(*model.words)
    bigrams = HashTable(*model.pairs)
    vocabulary = np.append(unigrams.keys[unigrams.keys != 0], np.uint64(1))
    word_indices = unigrams.get(vocabulary, missing=-1)
    for context, context_index in list(zip(vocabulary, word_indices))[::-97]:
        direct_probs = model.direct[
            bigrams.get(combine_hashes(vocabulary * 0 + context, vocabulary), -1)
        ]
        total = (
            direct_probs
            + model.backoff[context_index] * model.continuation[word_indices]
        ).sum(axis=0)
        assert total == pytest.approx([1, 1], abs=1e-3)


def test_classifies_unseen_texts_and_word_variants(model):
    generator = TextGenerator(2)
    clean_texts = [
        generator.article(lines) for lines in (1, 4, 40) for _ in range(30)
    ] + [DUPLICATED_ARTICLE]
    toxic_texts = [
        generator.edited(generator.article(), 3, ["«GRONK»", "splurgissimo,"])
        for _ in range(30)
    ]
    assert model.judge(pa.array(clean_texts))["score"].max() < 0.3
    assert model.judge(pa.array(toxic_texts))["score"].min() >= 0.3


def test_scores_and_retains_edge_case_rows_with_input_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "gronk splurga"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    scores = [row["score"] for row in records(score_toxicity(docs, model))]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) : -1]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert values(drop_toxic(docs, model)) == values(docs)[:-1]
    assert drop_toxic(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("marks, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, marks, score):
    model = train_toxicity(
        documents(spark, ["a b"]), spark.createDataFrame(marks, LABEL_SCHEMA)
    )
    assert model.judge(pa.array(["a b", "c"]))["score"].tolist() == [score, score]


def test_toxicity_scores_query_meets_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row["doc_id"]: row for row in records(toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in stored(data_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows_by_id[label["doc_id"]]["predicted"]) for label in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.95
