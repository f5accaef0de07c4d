"""MinHash signatures, LSH bands and odd sketches of word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
shared by two texts cancel when their sketches are XORed, so all bits measure the symmetric
difference. For similar texts this is nearly as accurate as comparing the signatures, at an eighth
of their size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from friperie.llm.batches import Columns, pack
from friperie.llm.words import combine_hashes, mix_bits, split_words, window_hashes

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch binary"
)
# Number of shingles hashed at a time, small enough to fit in the CPU cache.
_STRIDE = 512


@dataclass(frozen=True)
class Sketcher:
    """Similarity threshold and sketching parameters for near-duplicate detection.

    Texts are similar if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` percent. With the defaults, a pair exactly at the threshold is missed about twice in a
    million, because it shares none of its 51 bands or is rejected by its sketches. The false
    negative rate is far lower for more similar pairs.
    """

    width: int = 5
    percent: int = 75
    samples: int = 256
    band_size: int = 5
    bits: int = 1024
    # Number of standard errors an estimate must fall below the threshold to reject a pair.
    margin: float = 5.0

    def __post_init__(self):
        if not (
            self.width > 0
            and 0 < self.percent <= 100
            and 0 < self.band_size <= self.samples
        ):
            raise ValueError(f"width, percent or band_size is out of range in {self}")
        if self.bits % 64 or self.bits < self.samples:
            raise ValueError(
                "bits must be a multiple of 64, and no fewer than the samples"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Only ASCII letters are lowercased. A text shorter than `width` words is a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        windows = window_hashes(hashes, self.width)
        sets = []
        for start, end in zip(bounds, bounds[1:]):
            if end - start < self.width:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
            else:
                ordered = np.sort(windows[start : end - self.width + 1])
                sets.append(
                    ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
                )
        return sets

    def describe(self, texts: pa.Array) -> Columns:
        """Compute the `SKETCH_SCHEMA` columns. Equal shingle sets share a 128-bit fingerprint."""
        sets = self.shingle_sets(texts)
        signatures = self._min_hashes(sets)
        rows = np.arange(len(sets) + 1)
        n_bands = self.samples // self.band_size
        bands = combine_hashes(
            *np.split(signatures[:, : n_bands * self.band_size], self.band_size, axis=1)
        )
        bit_indices = (signatures % np.uint64(self.bits)).astype(np.int64) + rows[
            :-1, None
        ] * self.bits
        parity = np.bincount(bit_indices.ravel(), minlength=len(sets) * self.bits) & 1
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": pa.ListArray.from_arrays(
                rows * n_bands, bands.ravel().view(np.int64)
            ),
            "sketch": pack(np.packbits(parity), rows * (self.bits // 8)),
        }

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, 1e-300)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def max_distance(self) -> int:
        """Return the largest sketch Hamming distance at which a pair still gets an exact check."""
        threshold = self.percent / 100
        load = 8 * self.samples * (1 - threshold) / self.bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        sketch_variance = (
            self.bits * (math.exp(load) - 1 - load) / (4 * self.samples) ** 2
        )
        lower_bound = threshold - self.margin * math.sqrt(
            sampling_variance + sketch_variance
        )
        return int(
            np.flatnonzero(self.estimate(np.arange(self.bits + 1)) >= lower_bound).max()
        )

    def _min_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, with each minimum salted by its hash function."""
        salts = mix_bits(np.arange(self.samples, dtype=np.uint64))
        multipliers = salts.astype(np.uint32) | np.uint32(1)
        minima = np.full((len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32)
        for row, shingles in zip(minima, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(odd_hashes), _STRIDE):
                np.minimum(
                    row,
                    (odd_hashes[start : start + _STRIDE] * multipliers).min(axis=0),
                    out=row,
                )
        return mix_bits(minima + salts)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between sketches stored as 64-bit words along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)
