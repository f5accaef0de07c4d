"""Test that benchmark items match despite substituted numbers and names, without false positives.

All questions are synthetic.
"""

import pytest

from friperie.llm import frames
from friperie.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from friperie.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_executed_plan,
    records,
    stored,
    with_conflicting_columns,
)
from tests.support import values

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and {1} walks {4} {5} to the river. "
    "How much farther does {2} walk than {1} on the way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", "Tom", "Maria", 12, 5, "miles")
NUMBERS = "2 4 8 16 32 64 128 256 512 1024"
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    "Which river flows through old Lyon?",
    "Why not?",
    NUMBERS,
    None,
    "",
]
# Maps each text to its expected (item_id, changed_slots), or None if it should not match.
CASES = {
    ORIGINAL_QUESTION: (0, 0),
    ORIGINAL_QUESTION.upper(): (0, 0),
    ORIGINAL_QUESTION.title(): (0, 0),
    ORIGINAL_QUESTION.lower().replace(" ", ",\n "): (0, 0),
    ORIGINAL_QUESTION[:70] + " etc.": (0, 0),
    ORIGINAL_QUESTION.replace("river", "old stream"): (0, 0),
    ORIGINAL_QUESTION.replace("does Maria", "does Mario"): (0, 1),
    QUESTION_TEMPLATE.format("Émile", "Ada", "Émile", "1,250.5", "seven", "km"): (0, 8),
    QUESTION_TEMPLATE.format("Émile", "Ada", "Noor", 30, 7, "km"): None,
    QUESTION_TEMPLATE.format("Ada", "Ada", "Ada", 30, 7, "km"): None,
    ORIGINAL_QUESTION[:38]: None,
    "Which river flows through old Turin": (1, 1),
    "Which river flows through": None,
    "Why not?": None,
    NUMBERS: (3, 0),
    "1 3 5 7 9 11 13 15 17 19": None,
}


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def found(spark):
    generator = TextGenerator(1)
    texts = [f"{generator.article()} {case} {generator.sentence()}" for case in CASES]
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert "Python" not in get_executed_plan(matches)
    return {
        row["doc_id"]: (row["item_id"], row["changed_slots"])
        for row in records(matches)
    }


@pytest.mark.parametrize("doc, case", list(enumerate(CASES)))
def test_returns_expected_benchmark_match(found, doc, case):
    assert found.get(doc) == CASES[case]


def test_matches_slot_heavy_items_with_substituted_values(spark):
    race_template = (
        "{} runs {} {} in {} minutes. {} runs {} {} in {} minutes. Who is faster?"
    )
    mean_template = "Give the mean of the numbers {} {} {} {} {} {} {} {} {} {} {} {}."
    items = [
        race_template.format("Tom", 5, "km", 30, "Anna", 8, "km", 45),
        "Add 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10.",
        "Convert 5 km to Miles",
        mean_template.format(*range(12)),
    ]
    # Maps each text to its expected (item_id, matched_tokens, changed_slots), or None for no match.
    cases = {
        race_template.format("Ben", 7, "miles", 40, "Eva", 9, "miles", 55): (0, 17, 8),
        race_template.format("Ben", 7, "miles", 7, "Ben", 7, "feet", 7): None,
        "7 miles in 40 minutes. Eva runs 9 miles in 55 minutes. Who is faster?": (
            0,
            15,
            7,
        ),
        "Ben runs 7 miles in 40 minutes. Eva runs 9 miles": None,
        items[0].title(): (0, 17, 0),
        "so: Add 11, 12, 13, 14, 15, 16, 17, 18, 19 and 20, please": (1, 12, 10),
        "12, 13, 14, 15, 16, 17, 18, 19 and 20": None,
        "Convert 9 feet to Yards": (2, 5, 3),
        mean_template.format(*range(20, 32)): (3, 18, 12),
        mean_template.format(0, 1, 2, 3, *[50] * 8): (3, 10, 0),
    }
    matches = find_benchmark_matches(
        documents(spark, list(cases)), benchmark(spark, items)
    )
    expected = [
        (doc_id, *match) for doc_id, match in enumerate(cases.values()) if match
    ]
    assert (
        values(matches, "doc_id", "item_id", "matched_tokens", "changed_slots")
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_handles_edge_cases_and_match_at_end_of_long_text(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} {ORIGINAL_QUESTION}",
        ORIGINAL_QUESTION * 50,
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION,
        "clean",
    ]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 21, 22, 22, None])
    docs = with_conflicting_columns(docs, "contaminated", "item_id", "words")
    matches = find_benchmark_matches(
        docs, benchmark(spark, [ORIGINAL_QUESTION, ORIGINAL_QUESTION])
    )
    flagged = records(flag_contaminated(docs, matches))
    hits = [row for row in flagged if row["contaminated"]]
    assert len(flagged) == len(texts) and [row["doc_id"] for row in hits] == [
        20,
        21,
        22,
        22,
    ]
    assert {(row["n_items"], row["item_id"], row["coverage"]) for row in hits} == {
        (2, 1, 1.0)
    }
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(texts) - 4


@pytest.mark.parametrize(
    "texts, items", [([], [ORIGINAL_QUESTION]), ([ORIGINAL_QUESTION], [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_benchmark_matches(
            documents(spark, texts), benchmark(spark, items)
        ).collect()
        == []
    )


def test_contamination_flags_match_substring_search_on_sample_data(spark, data_dir):
    items = [" ".join(row["text"].split()) for row in stored(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in stored(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        values(benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
