"""Quality filtering by labelling each line as content or boilerplate.

A linear-chain conditional random field (CRF) scores each line from its features and the previous
line's label, so a short line counts as content within prose but as boilerplate within a menu.
Viterbi decoding finds the best labels, and a document is kept if enough of it is content.

The CRF is trained on sequences of labelled lines. If only document-level labels are available,
`weak_line_labels` derives line labels from them. Only the weights are fitted on a sample:
`find_common_lines` detects recurring lines over the whole corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    unhex,
    when,
    xxhash64,
)

from friperie.llm.batches import (
    Columns,
    lengths_to_bounds,
    list_slices,
    map_batches,
    segment_ids,
    pack,
    segment_sums,
    unpack,
    with_sliced_columns,
    with_text_columns,
)
from friperie.llm.chains import SequenceLayout, forward_backward, viterbi
from friperie.llm.frames import fits_broadcast, labelled_sample, spare_name
from friperie.llm.lines import FEATURES, Lines, common_line_features
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import materialize

CONTENT, BOILERPLATE = 0, 1
# Training splits documents into sequences of this many lines.
SEQUENCE_LINES = 32
# Length range of headers and footers. Shorter lines recur by chance, and longer ones as quotations.
COMMON_LINE_CHARS = (20, 200)

_COUNTS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_lines bigint"""
_LINES_SCHEMA = "{numbers} array<int>, {chars} array<int>, {scores} array<double>"
_LABELS_SCHEMA = "content_share double, boilerplate_lines array<int>"


class LineModel(NamedTuple):
    """CRF parameters: start scores, transition scores and feature weights for boilerplate."""

    start: np.ndarray
    transition: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each line's emission scores for both labels."""
        return np.outer(features @ self.weights, [CONTENT, BOILERPLATE])

    def describe(self, texts: pa.Array, stock: pa.Array) -> Columns:
        """Return each text's counts and line labels, given its common line numbers in `stock`."""
        stats = self.measure(texts)
        return {
            **stats,
            **self.decode(stats["numbers"], stats["chars"], stats["scores"], stock),
        }

    def measure(self, texts: pa.Array) -> Columns:
        """Compute each text's counts and per-line boilerplate scores, assuming no common lines."""
        lines = Lines(texts)
        no_common_lines = pa.nulls(len(texts), pa.list_(pa.int32()))
        scores = self.scores(lines.features(no_common_lines))[:, BOILERPLATE]
        return {
            "n_words": lines.per_text(lines.word_counts),
            "word_chars": lines.per_text(lines.chars),
            "n_symbols": lines.per_text(lines.symbols),
            "n_dup_lines": lines.per_text(lines.is_repeat),
            "n_repeat_words": lines.per_text(lines.repeated_words),
            "n_lines": np.diff(lines.bounds),
            "numbers": pa.ListArray.from_arrays(
                lines.bounds, lines.numbers.astype(np.int32)
            ),
            "chars": pa.ListArray.from_arrays(
                lines.bounds, lines.chars.astype(np.int32)
            ),
            "scores": pa.ListArray.from_arrays(lines.bounds, scores),
        }

    def decode(
        self, numbers: pa.Array, chars: pa.Array, scores: pa.Array, stock: pa.Array
    ) -> Columns:
        """Decode line labels from the `measure` output and the common line numbers in `stock`."""
        bounds = lengths_to_bounds(numbers.value_lengths().to_numpy())
        numbers, chars, scores = (
            array.flatten().to_numpy() for array in (numbers, chars, scores)
        )
        for name, feature in common_line_features(
            segment_ids(bounds), numbers, stock
        ).items():
            scores = scores + feature * self.weights[FEATURES.index(name)]
        scores = np.outer(scores, [CONTENT, BOILERPLATE])
        is_boilerplate = (
            viterbi(scores, bounds, self.start, self.transition) == BOILERPLATE
        )
        content_chars = segment_sums(chars * ~is_boilerplate, bounds)
        return {
            "content_share": content_chars / np.maximum(segment_sums(chars, bounds), 1),
            "boilerplate_lines": pa.ListArray.from_arrays(
                lengths_to_bounds(segment_sums(is_boilerplate, bounds)),
                numbers[is_boilerplate],
            ),
        }


# An all-zero model that labels every line as content.
UNTRAINED_MODEL = LineModel(np.zeros(2), np.zeros((2, 2)), np.zeros(len(FEATURES)))


def find_common_lines(
    docs: DataFrame, min_contexts: int = 4, text: str = "text"
) -> DataFrame:
    """Return the `digest` of each text that has common lines, and their 0-based line `numbers`.

    A line is common if it occurs in at least `min_contexts` distinct contexts (adjacent lines)
    across `docs`. This catches footers but not duplicated articles. Only hashes are shuffled.
    """
    lines = docs.select(_digest(text).alias("digest"), split(text, "\n").alias("all"))
    lines = lines.select("*", posexplode_outer("all").alias("number", "line"))
    lines = lines.filter(length("line").between(*COMMON_LINE_CHARS))
    context = xxhash64(
        *(get("all", col("number") + offset) for offset in (-1, 1))
    ).alias("beside")
    lines = lines.select("digest", "number", xxhash64("line").alias("line"), context)
    lines = materialize(lines, "lines")
    counts = lines.groupBy("line").agg(count_distinct("beside").alias("spread"))
    common = materialize(
        counts.filter(col("spread") >= min_contexts).select("line"), "recurring"
    )
    by_text = join_lookup(lines, common, ["line"], "inner").groupBy("digest")
    return materialize(by_text.agg(collect_set("number").alias("numbers")), "stock")


def weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    stock: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Return `text` and `boilerplate_lines` for at most `rows_per_class` documents per class.

    In a bad document (label 0), every line is boilerplate. In a good one (label 1), only the common
    lines in `stock` are, which defaults to `find_common_lines` on `docs`. Texts that fail the base
    rules of `evaluate_quality` are excluded.
    """
    stock = find_common_lines(docs, text=text) if stock is None else stock
    sample = labelled_sample(docs, labels, label, rows_per_class, key, text)
    # A text rejected as short or repetitive is no evidence that its lines are boilerplate.
    # Those rules do not use common lines, and an empty lookup lets Spark eliminate the join.
    sample = evaluate_quality(sample, UNTRAINED_MODEL, stock=stock.limit(0)).filter(
        ~col("base_failed")
    )
    all_lines = sequence(lit(0), size(split("text", "\n")) - 1)
    boilerplate = when(col("label") == 0, all_lines).otherwise(
        coalesce("stock", F.array())
    )
    sample = _with_common_lines(sample, stock, "text", "stock")
    return sample.select("text", boilerplate.alias("boilerplate_lines"))


def train_line_model(
    examples: DataFrame,
    max_sequences: int = 4_000,
    steps: int = 300,
    stock: DataFrame | None = None,
) -> LineModel:
    """Train the CRF on `text` and `boilerplate_lines` (0-based line numbers).

    Training uses a hash-based sample of at most `max_sequences` sequences of `SEQUENCE_LINES` lines.
    With no examples, the model labels every line as content. `stock` is the `find_common_lines`
    output for the examples' source corpus; by default it is computed from the examples alone.
    """
    examples = materialize(examples.select("text", "boilerplate_lines"), "examples")
    examples = _with_common_lines(examples, stock, "text", "stock")

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        ):
            lines, boilerplate = (
                Lines(chunk.column(0).fill_null("")),
                chunk.column(1).to_pylist(),
            )
            numbers = np.split(lines.numbers, lines.bounds[1:-1])
            labels = np.concatenate(
                [
                    np.isin(nums, flagged or [])
                    for nums, flagged in zip(numbers, boilerplate)
                ]
            )
            offsets = np.arange(len(labels)) - np.repeat(
                lines.bounds[:-1], np.diff(lines.bounds)
            )
            bounds = np.append(
                np.flatnonzero(offsets % SEQUENCE_LINES == 0), len(labels)
            )
            rows = np.column_stack([labels, lines.features(chunk["stock"])]).astype(
                np.float32
            )
            yield {"lines": pack(rows.ravel(), bounds * rows.shape[1])}

    packed = map_batches(examples, "lines binary", build_sequences)
    packed = packed.orderBy(xxhash64("lines")).limit(max_sequences).toArrow()
    values, bounds = unpack(packed["lines"].combine_chunks(), np.float32)
    rows = values.reshape(-1, 1 + len(FEATURES)).astype(np.float64)
    return fit_crf(rows[:, 1:], rows[:, 0].astype(int), bounds // rows.shape[1], steps)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, steps: int
) -> LineModel:
    """Maximise the conditional log-likelihood of the labels using Adam, with a small L2 penalty."""

    def build_model(params: np.ndarray) -> LineModel:
        return LineModel(params[:2], params[2:6].reshape(2, 2), params[6:])

    params, grad_mean, grad_sq_mean = np.zeros((3, 6 + features.shape[1]))
    if not len(labels):
        return build_model(params)
    transitions = np.bincount(
        np.delete(2 * labels[:-1] + labels[1:], bounds[1:-1] - 1), minlength=4
    )
    observed = np.concatenate(
        [np.bincount(labels[bounds[:-1]], minlength=2), transitions, labels @ features]
    )
    layout = SequenceLayout(bounds)
    features = features[layout.order]
    for step in range(1, steps + 1):
        model = build_model(params)
        potentials = map(
            np.exp, (model.start, model.transition, model.scores(features))
        )
        marginals, starts, transitions = forward_backward(layout, *potentials)
        expected = np.concatenate(
            [starts, transitions.ravel(), marginals[:, BOILERPLATE] @ features]
        )
        gradient = observed - expected - 0.1 * params
        grad_mean += 0.1 * (gradient - grad_mean)
        grad_sq_mean += max(0.01, 1 / step) * (gradient**2 - grad_sq_mean)
        params = params + 0.2 * (1 - step / steps) * grad_mean / (
            np.sqrt(grad_sq_mean) + 1e-9
        )
    return build_model(params)


def evaluate_quality(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
    stock: DataFrame | None = None,
) -> DataFrame:
    """Add counts, line labels and quality flags, computed over each document's full text.

    `stock` is the `find_common_lines` output for a corpus that includes `docs`; by default it is
    computed from `docs` alone.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and
    `n_lines`, as defined by `Lines`. `boilerplate_lines` lists 0-based line numbers, and
    `content_share` is the fraction of word characters in the remaining lines. `base_failed` is true
    if a text has fewer than `min_words` words or more than `max_repeat_percent` percent repeated
    words. Otherwise, it is `kept` if its content share is at least `min_content_share`.

    Null texts and texts with no words get 0 for all counts and the share. Label ties resolve to
    content, and identical texts get identical results. Empty input gives an empty result. Other
    columns pass through, unless an added column of the same name overwrites them.
    """
    stock = find_common_lines(docs, text=text) if stock is None else stock
    label_lines = (
        _label_after_join if fits_broadcast(stock) else _label_with_shuffle_join
    )
    df = label_lines(docs, model, stock, text)
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~failed & (col("content_share") >= min_content_share)
    return df.withColumns({"base_failed": failed, "kept": passed})


def strip_boilerplate(evaluated_docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the `kept` documents without the lines `evaluate_quality` labelled as boilerplate."""
    lines = F.filter(
        split(text, "\n"), lambda _, i: ~array_contains("boilerplate_lines", i)
    )
    return evaluated_docs.filter("kept").withColumn(text, array_join(lines, "\n"))


def _label_after_join(
    docs: DataFrame, model: LineModel, stock: DataFrame, text: str
) -> DataFrame:
    """Add counts and labels in one step after a broadcast join, using one Python worker per task."""
    common_col = spare_name("stock")
    schema = f"{_COUNTS_SCHEMA}, {_LABELS_SCHEMA}"
    df = _with_common_lines(docs, stock, text, common_col)
    return with_text_columns(df, text, schema, model.describe, common_col).drop(
        common_col
    )


def _label_with_shuffle_join(
    docs: DataFrame, model: LineModel, stock: DataFrame, text: str
) -> DataFrame:
    """Add counts and labels, scoring the lines before a shuffle join and decoding after it.

    The join shuffles three numbers per line, and the text only if it is used downstream.
    """
    temp_cols = {
        name: spare_name(name) for name in ("numbers", "chars", "scores", "stock")
    }

    def compute_stats(texts: pa.Array) -> Columns:
        return {
            temp_cols.get(name, name): values
            for name, values in model.measure(texts).items()
        }

    df = with_text_columns(
        docs,
        text,
        f"{_COUNTS_SCHEMA}, {_LINES_SCHEMA.format(**temp_cols)}",
        compute_stats,
    )
    df = _with_common_lines(df, stock, text, temp_cols["stock"])
    cols = list(temp_cols.values())
    return with_sliced_columns(
        df, cols, _LABELS_SCHEMA, model.decode, list_slices
    ).drop(*cols)


def _digest(text: str) -> Column:
    return unhex(md5(text))


def _with_common_lines(
    docs: DataFrame, stock: DataFrame | None, text: str, output_col: str
) -> DataFrame:
    """Add each text's common line numbers as `output_col`, or null if it has none."""
    stock = find_common_lines(docs, text=text) if stock is None else stock
    digest_col = spare_name("digest")
    hashed_docs = docs.withColumn(digest_col, _digest(text))
    return join_lookup(
        hashed_docs, stock.toDF(digest_col, output_col), [digest_col]
    ).drop(digest_col)
