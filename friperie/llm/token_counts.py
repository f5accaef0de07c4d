"""Exact token counts for byte-level BPE, using a two-tier map-side lookup.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. The
first tier is a compact hash table of frequent pre-tokens, built once and broadcast. Misses fall
back to a cache in each Python worker, and only cache misses are encoded. Pre-tokens are never
shuffled.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from friperie.llm.batches import (
    Columns,
    lengths_to_bounds,
    map_batches,
    pack,
    segment_sums,
    text_slices,
    unpack,
    with_text_columns,
)
from friperie.llm.hash_table import HashTable
from friperie.llm.words import Words, hash_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Larger texts are excluded from the lookup table's sample to keep its size bounded.
_MAX_SAMPLED_BYTES = 16 << 10


class TokenCounter:
    """A token counter backed by a lookup table and a cache of token counts per pre-token."""

    def __init__(
        self, definition: str, table: HashTable | None = None, cache_size: int = 1 << 19
    ):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "pre-token lengths add up only for a plain byte-level BPE tokenizer"
            )
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.specials = "|".join(map(re.escape, special_tokens))
        self.table = table or HashTable.of_places(np.empty(0, np.uint64))
        # Generational cache: when the young generation fills, old entries not reused are evicted.
        self.young = {}
        self.old = {}
        self.generation = cache_size // 2
        self.classes = np.zeros(0x110000, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Each special token string counts as one token."""
        if not self.specials:
            return self._count_plain(texts)
        segments = pc.split_pattern_regex(texts, self.specials)
        bounds = lengths_to_bounds(segments.value_lengths().to_numpy())
        return segment_sums(self._count_plain(segments.flatten()) + 1, bounds) - 1

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts at pre-token boundaries, except between an apostrophe and a letter.

        A contraction thus stays attached to the letters after it, and the tokenizer splits that
        piece itself.
        """
        raw, bounds = unpack(texts)
        code_points = np.frombuffer(
            raw.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = np.flatnonzero(raw & 0xC0 != 0x80)
        classes = self._classify(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[offsets.searchsorted(bounds)] = True

        # Split the last whitespace character before a word from its run. If it is a plain space,
        # attach it to the word.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        joins_next = (is_last_space & (code_points[:-1] == ord(" "))) | (
            (code_points[:-1] == ord("'")) & (classes[1:] == _LETTER)
        )
        is_boundary = is_text_start[:-1]
        is_boundary[1:] |= (classes[1:] != classes[:-1]) & ~joins_next
        is_boundary[:-1] |= is_last_space
        starts = offsets[is_boundary]
        pieces = (
            pack(raw, np.append(starts, len(raw))).view(pa.string()).dictionary_encode()
        )
        return Words(
            pieces.dictionary, pieces.indices.to_numpy(), starts.searchsorted(bounds)
        )

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Run the tokenizer and return the token count of each pre-token."""
        encoded = self.tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        pieces, codes, bounds = self.pre_tokens(texts)
        hashes = hash_strings(pieces)
        lengths = self.table.get(hashes, missing=-1)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._through_cache(
            hashes[misses].tolist(), pieces.take(misses)
        )
        return segment_sums(lengths[codes], bounds)

    def _through_cache(self, hashes: list[int], pieces: pa.Array) -> np.ndarray:
        get_young, get_old = self.young.get, self.old.get
        lengths = np.array(
            [get_young(key) or get_old(key, 0) for key in hashes], np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self.encode(pieces.take(misses))
        self.young.update(zip(hashes, lengths.tolist()))
        if len(self.young) > self.generation:
            self.young, self.old = {}, self.young
        return lengths

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters via the tokenizer, whose Unicode tables may differ from Python's."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self.classes.take(code_points) == _UNKNOWN]
        ).tolist():
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matching_classes = (
                kind
                for kind, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matching_classes, _SPACE)
        return self.classes.take(code_points)


def load_tokenizer(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local `folder`, by default `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def build_length_table(
    docs: DataFrame,
    tokenizer: str,
    size: int = 1 << 18,
    sample_rows: int = 4_000,
    text: str = "text",
) -> HashTable:
    """Build a lookup table of token counts for the `size` most frequent pre-tokens.

    Frequencies come from a sample of at most `sample_rows` texts. The table is only an optimization
    and never affects the counts, so it can be reused for other corpora.
    """

    def build_entries(batches):
        counter, frequencies = TokenCounter(tokenizer), []
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch.column(0))
        ):
            pieces, codes, _ = counter.pre_tokens(chunk)
            frequencies.append(pa.table({"piece": pieces, "uses": np.bincount(codes)}))
        if frequencies:
            totals = (
                pa.concat_tables(frequencies)
                .group_by("piece")
                .aggregate([("uses", "sum")])
            )
            pieces = totals.sort_by([("uses_sum", "descending")])["piece"][
                :size
            ].combine_chunks()
            yield {
                "hash": hash_strings(pieces).view(np.int64),
                "tokens": counter.encode(pieces),
            }

    texts = docs.select(F.col(text).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    sample = sample.filter(octet_length("text") <= _MAX_SAMPLED_BYTES).limit(
        sample_rows
    )
    entries = map_batches(sample, "hash bigint, tokens int", build_entries)
    hashes, lengths = (
        col.to_numpy() for col in entries.filter("tokens < 256").toArrow().columns
    )
    return HashTable.of(hashes.view(np.uint64), lengths.astype(np.uint8))


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    table: HashTable | None = None,
    cache_size: int = 1 << 19,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text without added special tokens.

    `table` is the first-tier lookup, by default built from these texts with `build_length_table`.
    `cache_size` bounds the entries in each worker's second-tier cache. Null or empty text has 0
    tokens, and identical texts have equal counts. Empty input returns an empty result. Other
    columns pass through, but an existing `n_tokens` column is replaced.
    """
    table = table or build_length_table(docs, tokenizer, text=text)
    # Workers retain broadcast values between tasks, so a counter stored in this dict is reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "table": tuple(table)}
    )

    def count_batch(texts: pa.Array) -> Columns:
        state = broadcast_state.value
        if "counter" not in state:
            state["counter"] = TokenCounter(
                state["tokenizer"], HashTable(*state["table"]), cache_size
            )
        return {"n_tokens": state["counter"].count(texts)}

    return with_text_columns(docs, text, "n_tokens bigint", count_batch)
