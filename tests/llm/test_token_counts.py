"""Tests that token counts match the tokenizer regardless of which cache tier serves them."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from friperie.llm.queries import token_counts
from friperie.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_length_table,
    load_tokenizer,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    records,
    stored,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ​﻿'''  ",
    *"as d t re ll ve m S 1 ² ٣ Ⅷ . ! _ é é ß 字 👗 \U00011f04 \U0010ffff \x00".split(
        " "
    ),
    "<|endoftext|>",
    "<|endoftext",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return load_tokenizer()


def reference_token_counts(definition: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_str(definition)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_random_text_counts_match_reference_with_small_cache(definition):
    rng = random.Random(1)
    counter = TokenCounter(definition, cache_size=64)
    for _ in range(20):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(1_000)
        ]
        assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
            definition, texts
        )
    assert counter.count(pa.array([""])).tolist() == [0]


def test_encodes_only_pieces_missing_from_both_cache_tiers(spark, definition):
    counter = TokenCounter(
        definition, build_length_table(documents(spark, [" a a a b"]), definition, 1)
    )
    original_encode, encode_calls = counter.encode, []
    counter.encode = lambda pieces: encode_calls.append(
        pieces.to_pylist()
    ) or original_encode(pieces)
    for text in (" a b a", " b c"):
        counter.count(pa.array([text]))
    assert encode_calls == [[" b"], [" c"]]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, definition):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "n_tokens")
    counts_df = count_tokens(docs, definition)
    assert [row["n_tokens"] for row in records(counts_df)] == reference_token_counts(
        definition, EDGE_CASE_TEXTS * 2
    )
    assert "hashpartitioning" not in get_executed_plan(counts_df)
    assert count_tokens(documents(spark, []), definition).collect() == []


def test_rejects_tokenizer_with_non_additive_piece_counts():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(load_tokenizer("word_bpe_49k.json"))


def test_token_counts_query_matches_reference(spark, data_dir, definition):
    texts = [
        doc["text"]
        for doc in sorted(stored(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    ]
    actual = [tuple(row.values())[1:] for row in records(token_counts(spark, data_dir))]
    expected_counts = reference_token_counts(definition, texts)
    assert actual == [
        (len(text.encode()), count, count > 1_024)
        for text, count in zip(texts, expected_counts)
    ]
