"""Line-level statistics and features for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from friperie.llm.batches import lengths_to_bounds, segment_ids, segment_sums, unpack
from friperie.llm.words import combine_hashes, mix_bits, split_words, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Phrases typical of legal notices and site boilerplate.
NOTICE_PATTERN = (
    r"(?i)©|copyright|all rights reserved|licensed under|spdx-|cookie|privacy policy|terms of "
    r"|subscribe|sign in|log in|click here|read more|https?://"
)
FEATURES = (
    "bias",
    "log_words",
    "word_length",
    "short_words",
    "symbols",
    "digits",
    "capitals",
    "wordless",
    "stutter",
    "repeated_words",
    "repeated_line",
    "starts_sentence",
    "ends_sentence",
    "notice",
    "stock_line",
    "stock_neighbours",
    "first",
    "last",
)


class Lines:
    """The lines that contain at least one word; text `i` spans `bounds[i]` to `bounds[i + 1]`.

    Texts are split on line feeds. Per-line arrays hold the line number within the text, the
    `word_counts`, the number of code points in words (`chars`), the number of `SYMBOLS`, whether the
    line duplicates an earlier one (`is_repeat`), and the number of words covered by a window of
    `REPEAT_WINDOW` words that occurs more than once in the text.
    """

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        all_lines = split.flatten()
        all_bounds = lengths_to_bounds(split.value_lengths().to_numpy())
        self._words = split_words(all_lines)
        has_word = np.diff(self._words.bounds) > 0
        self._lines = all_lines.filter(has_word)
        self.bounds = lengths_to_bounds(has_word)[all_bounds]
        self._text_of = segment_ids(self.bounds)
        self.numbers = np.flatnonzero(has_word) - all_bounds[self._text_of]
        self.word_counts = np.diff(self._words.bounds)[has_word]
        self._word_bounds = lengths_to_bounds(self.word_counts)

        self._lengths = pc.utf8_length(self._words.vocabulary).to_numpy()
        self.chars = self._per_line(self._lengths)
        self.symbols = self._per_line(self._occurrences(SYMBOLS))
        self.is_repeat = self._repeated_lines()
        self.repeated_words = segment_sums(
            self._in_repeated_window(), self._word_bounds
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(values, self.bounds)

    def features(self, common_lines: pa.Array) -> np.ndarray:
        """Return a matrix of lines by `FEATURES`, with all features on roughly unit scale.

        `common_lines` holds, per text, the numbers of its lines that recur in the corpus, or null.
        """
        vocabulary, codes, _ = self._words
        first_word = self._word_bounds[:-1]
        last_word = self._word_bounds[1:] - 1
        is_first, is_last = _first_last_line_masks(self._text_of)
        is_capitalized, ends_sentence, has_no_letters = (
            pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
            for pattern in (r"^\p{Lu}", r"[.!?。][\"')»”]*$", r"^\P{L}*$")
        )
        repeats_previous = codes == np.roll(codes, 1)
        repeats_previous[first_word] = False
        # Smooth the denominator so that a single word cannot dominate the ratios of a short line.
        smoothed_counts = self.word_counts + 2.0
        values = {
            "bias": np.ones(len(smoothed_counts)),
            "log_words": np.log(np.minimum(smoothed_counts, 200)) - 3,
            "word_length": np.log(np.minimum(self.chars / self.word_counts, 30) / 5),
            "short_words": self._per_line((self._lengths <= 3) & ~has_no_letters)
            / smoothed_counts,
            "symbols": np.sqrt(
                self._per_line(self._occurrences(SYMBOLS) > 0) / smoothed_counts
            ),
            "digits": self._per_line(self._occurrences(b"0123456789") > 0)
            / smoothed_counts,
            "capitals": self._per_line(is_capitalized) / smoothed_counts,
            "wordless": self._per_line(has_no_letters) / smoothed_counts,
            "stutter": segment_sums(repeats_previous, self._word_bounds)
            / smoothed_counts,
            "repeated_words": self.repeated_words / smoothed_counts,
            "repeated_line": self.is_repeat,
            "starts_sentence": is_capitalized[codes[first_word]],
            "ends_sentence": ends_sentence[codes[last_word]],
            "notice": pc.match_substring_regex(self._lines, NOTICE_PATTERN).to_numpy(
                zero_copy_only=False
            ),
            **common_line_features(self._text_of, self.numbers, common_lines),
            "first": is_first,
            "last": is_last,
        }
        return np.column_stack([values[name] for name in FEATURES])

    def _per_line(self, vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[self._words.codes], self._word_bounds)

    def _occurrences(self, characters: bytes) -> np.ndarray:
        raw, bounds = unpack(self._words.vocabulary)
        return segment_sums(np.isin(np.arange(256), list(characters))[raw], bounds)

    def _repeated_lines(self) -> np.ndarray:
        line_codes = self._lines.dictionary_encode().indices.to_numpy()
        is_repeat = np.ones(len(line_codes), bool)
        is_repeat[np.unique(self._text_of << 32 | line_codes, return_index=True)[1]] = (
            False
        )
        return is_repeat

    def _in_repeated_window(self) -> np.ndarray:
        """Flag each token covered by a repeated window. Windows are compared by 64-bit hash."""
        text_ids = np.repeat(self._text_of, self.word_counts).astype(np.uint64)
        windows = window_hashes(
            mix_bits(self._words.codes.astype(np.uint64)), REPEAT_WINDOW
        )
        starts = np.flatnonzero(
            text_ids[: len(windows)] == text_ids[REPEAT_WINDOW - 1 :]
        )
        keys = combine_hashes(text_ids[starts], windows[starts])
        order = keys.argsort()
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
        covered = np.zeros(len(text_ids), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeated_starts + offset] = True
        return covered


def common_line_features(
    text_ids: np.ndarray, line_numbers: np.ndarray, common_lines: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the corpus-dependent `FEATURES` for lines identified by text index and line number."""
    is_first, is_last = _first_last_line_masks(text_ids)
    common_text_ids = segment_ids(
        lengths_to_bounds(common_lines.value_lengths().fill_null(0).to_numpy())
    )
    common_keys = common_text_ids << 32 | common_lines.flatten().to_numpy()
    is_common = np.isin(text_ids << 32 | line_numbers, common_keys)
    neighbour_is_common = (
        np.roll(is_common, 1) & ~is_first,
        np.roll(is_common, -1) & ~is_last,
    )
    return {
        "stock_line": is_common,
        # Junk tends to span consecutive lines and headers do not; this lets the model tell them apart.
        "stock_neighbours": sum(neighbour_is_common),
    }


def _first_last_line_masks(text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first and the last line of each text."""
    return np.diff(text_ids, prepend=-1) != 0, np.diff(text_ids, append=-1) != 0
