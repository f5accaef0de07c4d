"""Test token counts, likelihood scoring and training for the hidden Markov language model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from friperie.llm.hidden_markov import (
    SHAPES,
    TrainingConfig,
    count_words,
    encode,
    score,
    score_corpus,
    train,
)
from friperie.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    tokenize_lowercase,
    records,
    stored,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(states=3, parts=1, full_passes=0)


def tokens(text: str | None) -> list[str]:
    return [*tokenize_lowercase(text), ""]


def assert_exact_counts(rows: list[dict], texts: list[str | None]) -> None:
    train_texts = (
        text for row, text in zip(rows, texts, strict=True) if not row["held_out"]
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for row, text in zip(rows, texts):
        frequencies = [counts[token] for token in tokens(text)]
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["train_tokens"] == total and row["base_score"] == pytest.approx(
            baseline, rel=1e-10
        )
        assert -math.inf < row["score"] < 0


def gain_per_token(rows: list[dict]) -> float:
    held_out = [row for row in rows if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    return gain / sum(row["n_tokens"] for row in held_out)


def test_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.article() for _ in range(21)),
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    docs = documents(spark, texts, [None, *range(1, len(texts) - 1), len(texts) - 2])
    docs = with_conflicting_columns(docs, "part", "score", "word")
    scored = score_corpus(
        docs, col("doc_id") % 4 > 0, FAST_TRAINING, own_symbols=5, frequent_words=20
    )
    rows = records(scored)
    assert_exact_counts(rows, texts)
    assert rows[0]["held_out"] and rows[-1] == rows[-2]


def test_score_equals_model_log_likelihood(spark):
    texts = ["a b a b a", "a b cat cot", "b cat unseen"]
    docs = documents(spark, texts)
    train_filter = col("doc_id") < 2
    vocabulary = count_words(docs.filter(train_filter))
    encoded = encode(docs, vocabulary, train_filter, FAST_TRAINING)
    model = train(encoded, vocabulary, FAST_TRAINING)
    assert (
        model.emission.sum(axis=0) == pytest.approx(1) == model.transition.sum(axis=1)
    )

    counts = Counter(tokens(texts[0]) + tokens(texts[1]))
    forward_probs = model.start
    symbols = np.frombuffer(records(encoded, "key")[2]["symbols"], np.uint16)
    for token, symbol in zip(tokens(texts[2]), symbols, strict=True):
        smoothed_total = (
            vocabulary.symbol_tokens[symbol] + vocabulary.symbol_words[symbol] + 1
        )
        token_prob = (counts[token] + 1) / smoothed_total if symbol < SHAPES else 1
        forward_probs = (
            forward_probs * model.emission[symbol] * token_prob
        ) @ model.transition
    actual = records(score(encoded, vocabulary, model), "key")[2]["score"]
    assert actual == pytest.approx(math.log10(forward_probs.sum()), rel=1e-10)


def test_model_learns_word_order(spark):
    generator_a = TextGenerator(1)
    generator_b = TextGenerator(2, "ox ux ax ix ek ok uk")
    pairs_per_doc = (
        zip(generator_a.words(40), generator_b.words(40)) for _ in range(400)
    )
    texts = [
        " ".join(word for pair in pairs for word in pair) for pairs in pairs_per_doc
    ]
    texts[1] = " ".join(sorted(texts[0].split()))
    config = TrainingConfig(states=4, parts=6, full_passes=2)
    rows = records(score_corpus(documents(spark, texts), col("doc_id") >= 40, config))
    assert gain_per_token(rows) > 0.15
    assert rows[0]["score"] > rows[1]["score"] + 10


def test_handles_empty_training_set_and_empty_corpus(spark):
    texts = ["some words", None]
    assert_exact_counts(
        records(score_corpus(documents(spark, texts), lit(False), FAST_TRAINING)), texts
    )
    assert score_corpus(documents(spark, []), lit(True), FAST_TRAINING).collect() == []


def test_model_outperforms_unigram_baseline_on_sample_data(spark, data_dir):
    rows = records(language_model_scores(spark, data_dir))
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    assert_exact_counts(rows, [texts[doc_id] for doc_id in sorted(texts)])
    assert gain_per_token(rows) > 0.2
