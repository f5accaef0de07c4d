"""Test quality counts against a reference implementation, and test CRF boilerplate detection."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from friperie.llm.chains import viterbi
from friperie.llm.line_quality import (
    BOILERPLATE,
    UNTRAINED_MODEL,
    LineModel,
    evaluate_quality,
    strip_boilerplate,
    train_line_model,
    weak_line_labels,
)
from friperie.llm.lines import FEATURES, Lines
from friperie.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    TextGenerator,
    documents,
    get_executed_plan,
    records,
    stored,
    with_conflicting_columns,
)
from tests.support import settings, get_shuffled_columns, values

LABEL_SCHEMA = "doc_id long, quality int"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def reference_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    generator = TextGenerator(1)
    fragments = ["a", "a", "a", "A", "<é>", " ", " ", " ", "\n", "\r\n"]
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(generator.choices(fragments, k=size)) for size in range(150)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    for row, text in zip(
        records(evaluate_quality(docs, UNTRAINED_MODEL)), texts, strict=True
    ):
        assert row.items() >= reference_counts(text).items()
        assert row["kept"] != row["base_failed"] and row["a.b"] == "mine"


def test_short_line_gets_label_of_adjacent_lines(spark):
    generator = TextGenerator(1)

    def make_page(num_menu_lines: int, num_prose_lines: int) -> tuple[str, list[int]]:
        menu = [" | ".join(generator.words(6)) for _ in range(num_menu_lines)]
        prose = [generator.sentence(25) for _ in range(num_prose_lines)]
        for lines in (menu, prose):
            lines.insert(1, generator.sentence(2))
        return "\n".join([*menu, "", *prose]), list(range(len(menu)))

    pages = [
        make_page(generator.randint(2, 5), generator.randint(2, 5)) for _ in range(80)
    ]
    model = train_line_model(
        spark.createDataFrame(pages, "text string, boilerplate_lines array<int>")
    )
    texts, expected = zip(make_page(3, 4), make_page(30, 2))
    evaluated = evaluate_quality(documents(spark, texts), model)
    assert [row["boilerplate_lines"] for row in records(evaluated)] == list(expected)
    assert values(strip_boilerplate(evaluated), "text") == [
        texts[0][texts[0].index("\n\n") + 1 :]
    ]


def test_weak_labels_flag_low_quality_documents_and_footers_but_not_duplicates(spark):
    generator = TextGenerator(1)
    footer = "The same footer under many articles."
    texts = [f"{generator.article(2)}\n{footer}" for _ in range(5)] + [
        generator.article(2)
    ] * 5
    labels = [(doc_id, 1) for doc_id in range(11)] + [
        (11, 0),
        (11, 0),
        (12, None),
        (None, 0),
        (99, 0),
    ]
    docs = documents(spark, [*texts, None, generator.article(2), generator.article(2)])
    examples = weak_line_labels(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    actual = sorted(map(sorted, values(examples, "boilerplate_lines")))
    assert actual == [[]] * 5 + [[0, 1]] + [[2]] * 5


def test_footer_absent_from_labeled_documents_is_boilerplate(spark, tmp_path):
    generator = TextGenerator(1)
    footers = [generator.sentence(10) for _ in range(21)]
    last_lines = (
        [generator.sentence(10) for _ in range(100)] + footers[1:] * 5 + footers[:1] * 5
    )
    texts = [f"{generator.article(3)}\n{last_line}" for last_line in last_lines]
    texts += [f"{generator.article(3)}\n{generator.sentence(10)}"] * 5
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(doc_id, 1) for doc_id in range(200)], LABEL_SCHEMA)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = records(quality_verdicts(spark, str(tmp_path)))
    assert [row["n_boilerplate_lines"] for row in rows[200:]] == [1] * 5 + [0] * 5


def test_frequent_line_join_does_not_shuffle_text(spark, output):
    generator = TextGenerator(1)
    footer = "The same footer under many articles."
    documents(
        spark, [f"{generator.article(2)}\n{footer}" for _ in range(5)]
    ).write.parquet(output)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        evaluated = evaluate_quality(spark.read.parquet(output), UNTRAINED_MODEL)
        shuffled_columns = get_shuffled_columns(evaluated.drop("text"))
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns


def test_broadcasting_frequent_lines_uses_single_python_udf_pass(spark):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10m"}):
        plan = get_executed_plan(
            evaluate_quality(
                documents(spark, [TextGenerator(1).article()]), UNTRAINED_MODEL
            )
        )
    assert "BroadcastHashJoin" in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_labels_match_reference_decoding_with_all_features(spark, broadcast_limit):
    generator = TextGenerator(1)
    footer = "The same footer under many articles."
    texts = [
        f"{generator.article(2)}\n{footer}\n\n{generator.article(size)}"
        for size in range(8)
    ]
    long_text = "\n".join([*(f"{i}" for i in range(40_000)), footer])
    texts = [*texts, *EDGE_CASE_TEXTS, long_text, footer, f"{footer}\n \n{footer}"] * 2
    ids = [None, *(i // 3 for i in range(1, len(texts)))]
    weights = np.random.default_rng(1).normal(0, 0.3, len(FEATURES))
    weights[[FEATURES.index("stock_line"), FEATURES.index("stock_neighbours")]] = 6, -2
    model = LineModel(np.array([0.2, 0]), np.array([[0.5, 0], [-0.1, 0.4]]), weights)

    def compute_expected(text: str | None) -> tuple[float, list[int]]:
        lines = Lines(pa.array([text := text or ""]))
        footer_indices = [
            i for i, line in enumerate(text.split("\n")) if line == footer
        ]
        scores = model.scores(
            lines.features(pa.array([footer_indices], pa.list_(pa.int32())))
        )
        is_boilerplate = (
            viterbi(scores, lines.bounds, model.start, model.transition) == BOILERPLATE
        )
        content_share = lines.chars[~is_boilerplate].sum() / max(lines.chars.sum(), 1)
        return content_share, lines.numbers[is_boilerplate].tolist()

    docs = with_conflicting_columns(
        documents(spark, texts, ids), "numbers", "chars", "scores"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        evaluated = evaluate_quality(docs, model)
        actual = values(
            evaluated, "doc_id", "text", "scores", "content_share", "boilerplate_lines"
        )
    assert Counter(row[:2] for row in actual) == Counter(zip(ids, texts))
    assert [row[2:] for row in actual] == [
        ("mine", *compute_expected(row[1])) for row in actual
    ]


def test_empty_training_data_yields_zero_weight_model(spark):
    docs = documents(spark, [])
    model = train_line_model(
        weak_line_labels(docs, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert not any(
        params.any() for params in (model.start, model.transition, model.weights)
    )
    assert evaluate_quality(docs, model).collect() == []


def test_quality_results_match_reference_counts_and_labels_on_sample_data(
    spark, data_dir
):
    rows = {row["doc_id"]: row for row in records(quality_verdicts(spark, data_dir))}
    for doc in stored(data_dir, "documents"):
        assert rows[doc["doc_id"]].items() >= reference_counts(doc["text"]).items()
    is_correct = [
        rows[label["doc_id"]]["kept"] == label["quality"]
        for label in stored(data_dir, "labels")
    ]
    assert np.mean(is_correct) > 0.95
