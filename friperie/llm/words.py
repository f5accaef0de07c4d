"""Vectorized tokenization and hashing for batches of texts.

A word is a maximal run of characters other than space, tab, and U+000A to U+000D.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from friperie.llm.batches import lengths_to_bounds

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def with_end(self) -> "Words":
        """Append an end token to each text: the empty string, which cannot collide with a word."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        codes = np.insert(self.codes, self.bounds[1:], len(self.vocabulary))
        return Words(vocabulary, codes, self.bounds + np.arange(len(self.bounds)))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. `texts` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    bounds = lengths_to_bounds(is_word)[
        lengths_to_bounds(token_lists.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine hash columns into one hash per row. Column order matters."""
    combined = columns[0].copy()
    for hashes in columns[1:]:
        combined *= _MIX_1
        combined += hashes
    return mix_bits(combined)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return combine_hashes(
        *(hashes[offset : offset + n_windows] for offset in range(window_size))
    )
