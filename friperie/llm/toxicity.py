"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

A text is scored by its per-token log-likelihood ratio (LLR) between the toxic and non-toxic models.

Toxic examples are scarce, so independently trained models would differ by chance on every word,
and that noise would outweigh a few insults in a long text. Each model therefore uses class-specific
counts only for n-grams whose frequency differs significantly between the classes. Rare and neutral
n-grams use counts pooled across both classes, and both models ultimately back off to the pooled
continuation counts. A word with a discriminative stem is replaced by that stem, so that rare and
unseen forms of an insult share the same counts.

Platt scaling, fitted on the training texts, converts the LLR to a probability.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sign, struct, when

from friperie.llm.batches import (
    Columns,
    map_batches,
    segment_ids,
    pack,
    segment_sums,
    text_slices,
    unpack,
    with_text_columns,
)
from friperie.llm.frames import labelled_sample, stage_lookup
from friperie.llm.hash_table import HashTable
from friperie.llm.odd_sketches import Sketcher
from friperie.llm.words import Words, combine_hashes, hash_strings, split_words
from friperie.sources.scratch import materialize

THRESHOLD = 0.3
DISCOUNT = 0.75
STEM_LENGTHS = range(4, 9)
# Minimum ratio between the two classes' rates for a term to count as discriminative.
MIN_CONTRAST = 4
# Non-ASCII quotation marks and other punctuation to trim from words.
_UNICODE_PUNCTUATION = "«»‘’‚“”„‹›¡¿…–—"
# Evidence grows linearly up to this LLR, in nats per token, and logarithmically beyond it.
_EVIDENCE_UNIT = 0.02
# Pseudo-count of tokens that shrinks a text's LLR towards the baseline, as short texts are noisy.
_PRIOR_TOKENS = 20


class ToxicityModel(NamedTuple):
    """Both language models. Arrays have one row per entry, plus a final row for unseen entries.

    The two array columns are the non-toxic and toxic classes. The bigram probability is
    `P(word | context) = direct[bigram] + backoff[context] * continuation[word]`.
    """

    stems: pa.Array
    words: tuple
    pairs: tuple
    direct: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    # The baseline per-token LLR of non-toxic texts, and the Platt scaling intercept and slope.
    usual_gain: float = 0.0
    curve: tuple[float, float] = (0.0, 1.0)

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's `score`, token count and mean log-likelihood under each model."""
        hashes, codes, bounds = _tokenize(texts, self.stems)
        word_idx = HashTable(*self.words).get(hashes, missing=-1)[codes]
        bigram_idx = HashTable(*self.pairs).get(_pair_hashes(hashes[codes]), missing=-1)
        likelihood = (
            self.direct[bigram_idx]
            + self.backoff[np.roll(word_idx, 1)] * self.continuation[word_idx]
        )
        lengths = np.diff(bounds)
        non_toxic, toxic = (
            segment_sums(log_probs, bounds) / lengths
            for log_probs in np.log(likelihood).T
        )
        evidence = _evidence(toxic - non_toxic - self.usual_gain, lengths)
        return {
            "score": _sigmoid(self.curve[0] + self.curve[1] * evidence) * (lengths > 1),
            "n_tokens": lengths,
            "toxic_loglik": toxic,
            "ordinary_loglik": non_toxic,
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    bytes_per_class: int = 8 << 20,
    min_g_statistic: float = 12.0,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents labelled 1 or 0 in `labels`.

    For each class, whole texts are sampled in key hash order, up to `rows_per_class` and
    `bytes_per_class`. Texts over an eighth of the byte limit are skipped. This bounds the size of
    the model, which stores every word in the sample. Duplicates and near-duplicates count once. A
    term gets class-specific counts only if the G statistic of its document frequencies reaches
    `min_g_statistic`.

    Null labels and keys are ignored. If either class has no examples, the score is constant:
    1 if all examples are toxic, otherwise 0.
    """
    sample = labelled_sample(docs, labels, label_col, rows_per_class, key_col, text_col)
    sample = sample.filter(octet_length("text").between(1, bytes_per_class // 8))
    sample = _limit_bytes_per_class(_drop_near_duplicates(sample), bytes_per_class)
    class_counts = sample.groupBy("label", "class_size").agg(
        F.count("*").alias("texts")
    )
    classes = sorted(class_counts.collect())
    if len(classes) < 2:
        return _constant_model(bool(classes and classes[0].label))

    n_docs = np.array([row.texts for row in classes])
    stems = _select_significant_stems(sample, n_docs, min_g_statistic)
    model = ToxicityModel(
        stems, *_fit_kneser_ney(_count_pairs(sample, stems), n_docs, min_g_statistic)
    )
    llr = col("toxic_loglik") - col("ordinary_loglik")
    scored = score_toxicity(sample, model).select(llr, "n_tokens", "label").collect()
    llrs, lengths, y_true = np.array(scored).T
    baseline_llr = float(np.median(llrs[y_true == 0]))
    weights = np.array([row.class_size / row.texts for row in classes])[
        y_true.astype(int)
    ]
    curve = _fit_curve(_evidence(llrs - baseline_llr, lengths), y_true, weights)
    return model._replace(usual_gain=baseline_llr, curve=curve)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1), `predicted`, `n_tokens`, `toxic_loglik` and `ordinary_loglik`.

    `predicted` is 1 if the score is at least `threshold`, else 0. The score is deterministic and
    depends only on the full text. Null texts and texts without words score 0. Empty input gives
    empty output. Existing columns are preserved unless an added column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = (
        "score double, n_tokens bigint, toxic_loglik double, ordinary_loglik double"
    )
    scored = with_text_columns(
        docs,
        text_col,
        schema,
        lambda texts: ToxicityModel(*broadcast_model.value).judge(texts),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input columns."""
    wrapped = docs.select(col(text_col).alias("text"), struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates per class, so words in repeated texts do not appear discriminative."""
    sketcher = Sketcher(samples=16, band_size=2, bits=64)
    sketched = with_text_columns(
        sample, "text", "bands array<bigint>", sketcher.describe
    )
    sketched = materialize(sketched, "bands")
    min_draw = F.min("draw").over(Window.partitionBy("label", "band"))
    bands = sketched.select("label", "draw", explode("bands").alias("band"))
    duplicates = (
        bands.withColumn("first", min_draw).filter("draw > first").select("draw")
    )
    return sketched.drop("bands").join(
        stage_lookup(duplicates, "copies"), "draw", "left_anti"
    )


def _limit_bytes_per_class(sample: DataFrame, bytes_per_class: int) -> DataFrame:
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    within_limit = sample.withColumn("spent", cumulative_bytes).filter(
        col("spent") <= bytes_per_class
    )
    sample = sample.join(
        stage_lookup(within_limit.select("draw"), "drawn"), "draw", "left_semi"
    )
    # Counting expands these few texts into millions of rows, so repartition across all cores.
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return materialize(sample.repartition(num_partitions, "draw"), "examples")


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation, appending an end token to each text."""
    punct_to_space = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    raw, bounds = unpack(texts)
    cleaned = pack(
        np.frombuffer(raw.tobytes().translate(punct_to_space), np.uint8), bounds
    )
    words = split_words(cleaned.view(pa.string())).with_end()
    return words._replace(
        vocabulary=pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    )


def _generate_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the word prefixes for each stem length. A trailing space marks the end of a word."""
    terminated = pc.binary_join_element_wise(vocabulary, "", " ")
    return (pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS)


def _tokenize(
    texts: pa.Array, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes, codes and bounds, truncating words to their match in `stems`.

    A text's end token also serves as the context of the next text's first word.
    """
    vocabulary, codes, bounds = _normalize_words(texts)
    for stem in _generate_stems(vocabulary):
        vocabulary = pc.if_else(
            pc.is_in(stem, stems), stem, vocabulary
        )  # Longest match wins.
    return hash_strings(vocabulary), codes, bounds


def _pair_hashes(token_hashes: np.ndarray) -> np.ndarray:
    return combine_hashes(np.roll(token_hashes, 1), token_hashes)


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                yield label, texts


def _is_first_occurrence(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash within each text."""
    keys = combine_hashes(hashes, segment_ids(bounds).astype(np.uint64))
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _sum_per_class(prefix: str, value: Column) -> list[Column]:
    sums = (
        F.sum(when(col("label") == label, value.cast("int")).otherwise(0))
        for label in (0, 1)
    )
    return [
        total.cast("int").alias(f"{prefix}_{label}") for label, total in enumerate(sums)
    ]


def _stack_class_counts(counts: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([counts[f"{prefix}_{label}"].to_numpy() for label in (0, 1)])


def _select_significant_stems(
    sample: DataFrame, n_docs: np.ndarray, min_g_statistic: float
) -> pa.Array:
    """Select the discriminative stems. `n_docs` is the sample's document count per class."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for label, texts in _split_by_label(batches):
            vocabulary, codes, bounds = _normalize_words(texts)
            for length, stems in zip(STEM_LENGTHS, _generate_stems(vocabulary)):
                stems = stems.dictionary_encode()
                stem_codes = stems.indices.to_numpy()[codes]
                doc_freq = np.bincount(
                    stem_codes[
                        _is_first_occurrence(stem_codes.astype(np.uint64), bounds)
                    ]
                )
                full_length_idx = np.flatnonzero(
                    pc.utf8_length(stems.dictionary).to_numpy() == length
                )
                yield {
                    "stem": stems.dictionary.take(full_length_idx),
                    "label": [label] * len(full_length_idx),
                    "texts": doc_freq[full_length_idx],
                }

    counts = map_batches(
        sample, "stem string, label int, texts bigint", count_stems
    ).groupBy("stem")
    counts = counts.agg(*_sum_per_class("texts", col("texts")))
    counts = counts.filter("texts_0 + texts_1 > 1").toArrow()
    counts = counts.filter(
        _is_significant(_stack_class_counts(counts, "texts"), n_docs, min_g_statistic)
    )
    non_toxic, toxic = np.log(
        _stack_class_counts(counts, "texts") / n_docs + 1 / n_docs.sum()
    ).T
    contrasts = dict(zip(counts["stem"].to_pylist(), np.abs(toxic - non_toxic)))
    # Drop stems no more discriminative than a shorter prefix; they would only split its counts.
    stems = [
        stem
        for stem, contrast in contrasts.items()
        if all(
            contrast > contrasts.get(stem[:length], 0) for length in range(len(stem))
        )
    ]
    return pa.array(stems, pa.string())


def _count_pairs(sample: DataFrame, stems: pa.Array) -> DataFrame:
    """Count occurrences and bigram and word document frequencies, by bigram and class."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for label, texts in _split_by_label(batches):
            hashes, codes, bounds = _tokenize(texts, stems)
            token_hashes = hashes[codes]
            yield {
                "context": np.roll(token_hashes, 1).view(np.int64),
                "word": token_hashes.view(np.int64),
                "label": np.full(len(token_hashes), label, np.int8),
                "new_pair": _is_first_occurrence(_pair_hashes(token_hashes), bounds),
                "new_word": _is_first_occurrence(token_hashes, bounds),
            }

    schema = (
        "context bigint, word bigint, label tinyint, new_pair boolean, new_word boolean"
    )
    bigrams = map_batches(sample, schema, extract_bigrams).groupBy("context", "word")
    return bigrams.agg(
        *_sum_per_class("uses", lit(1)),
        *_sum_per_class("pair_texts", col("new_pair")),
        *_sum_per_class("word_texts", col("new_word")),
    )


def _fit_kneser_ney(
    counts: DataFrame, n_docs: np.ndarray, min_g_statistic: float
) -> tuple:
    """Fit interpolated Kneser-Ney tables from bigram counts over `n_docs` documents per class."""
    counts = materialize(counts, "pairs")
    aggregations = [
        F.sum(value).cast("int").alias(f"{name}_{label}")
        for label in (0, 1)
        for name, value in {
            "uses": col(f"uses_{label}"),
            "texts": col(f"word_texts_{label}"),
            "contexts": sign(f"uses_{label}"),
        }.items()
    ]
    words = counts.groupBy("word").agg(*aggregations).toArrow()
    # Bigrams seen in only one document do not generalize, so their mass goes to the backoff.
    bigrams = counts.filter("pair_texts_0 + pair_texts_1 > 1").toArrow()

    word_lookup = HashTable.of_places(words["word"].to_numpy().view(np.uint64))
    hash_columns = [
        bigrams[name].to_numpy().view(np.uint64) for name in ("context", "word")
    ]
    context_idx, word_idx = (
        word_lookup.get(hashes, missing=-1) for hashes in hash_columns
    )
    word_counts, doc_freq, continuation_counts = (
        np.vstack([_stack_class_counts(words, name), [0, 0]])
        for name in ("uses", "texts", "contexts")
    )
    # Scale class-specific counts up to the size of the whole sample.
    scale = word_counts.sum() / word_counts.sum(axis=0)

    def apply_discount(
        class_counts: np.ndarray, significant: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return counts before and after discounting, pooled across classes unless significant."""
        count = np.where(
            significant[:, None], class_counts, class_counts.sum(axis=1, keepdims=True)
        )
        factor = np.where(significant[:, None], scale, 1)
        return count * factor, np.maximum(count - DISCOUNT, 0) * factor

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(context_idx, column, len(word_counts)) for column in values.T]
        )

    word_significant = _is_significant(doc_freq, n_docs, min_g_statistic)
    pooled = continuation_counts.sum(axis=1)
    pooled_probs = (
        np.maximum(pooled - DISCOUNT, 0) + DISCOUNT * len(words) / len(pooled)
    ) / pooled.sum()
    count, discounted = apply_discount(continuation_counts, word_significant)
    continuation = (
        discounted + np.outer(pooled_probs, (count - discounted).sum(axis=0))
    ) / count.sum(axis=0)

    bigram_counts = _stack_class_counts(bigrams, "uses")
    bigram_significant = _is_significant(
        _stack_class_counts(bigrams, "pair_texts"), n_docs, min_g_statistic
    )
    count, discounted = apply_discount(
        bigram_counts, word_significant[word_idx] | bigram_significant
    )
    pruned_counts = (word_counts - sum_by_context(bigram_counts)).sum(
        axis=1, keepdims=True
    )
    direct = (
        discounted / np.maximum(sum_by_context(count) + pruned_counts, 1)[context_idx]
    )
    tables = np.vstack([direct, [0, 0]]), 1 - sum_by_context(direct), continuation
    bigram_lookup = HashTable.of_places(combine_hashes(*hash_columns))
    return (
        tuple(word_lookup),
        tuple(bigram_lookup),
        *(table.astype(np.float32) for table in tables),
    )


def _constant_model(is_toxic: bool) -> ToxicityModel:
    empty_lookup = tuple(HashTable.of_places(np.empty(0, np.uint64)))
    ones = np.ones((1, 2))
    model = ToxicityModel(
        pa.array([], pa.string()), empty_lookup, empty_lookup, ones * 0, ones, ones
    )
    return model._replace(curve=(np.inf if is_toxic else -np.inf, 0.0))


def _is_significant(
    doc_freq: np.ndarray, n_docs: np.ndarray, min_g_statistic: float
) -> np.ndarray:
    """Flag terms whose per-class document frequencies pass both a G-test and `MIN_CONTRAST`."""
    pooled_rate = doc_freq.sum(axis=1) / n_docs.sum()
    statistic = np.zeros(len(doc_freq))
    for freq, size in zip(doc_freq.T, n_docs):
        for observed, expected in (
            (freq, size * pooled_rate),
            (size - freq, size * (1 - pooled_rate)),
        ):
            statistic += observed * np.log(
                np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9)
            )
    rates = doc_freq / n_docs
    return (2 * statistic >= min_g_statistic) & (
        rates.max(axis=1) >= MIN_CONTRAST * rates.min(axis=1)
    )


def _evidence(llr: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    return np.arcsinh(llr * n_tokens / (n_tokens + _PRIOR_TOKENS) / _EVIDENCE_UNIT)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _fit_curve(
    evidence: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by weighted logistic regression on smoothed labels."""
    n_toxic = y_true.sum()
    n_non_toxic = (1 - y_true).sum()
    target = np.where(y_true > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.column_stack([np.ones_like(evidence), evidence])
    coef = np.zeros(2)
    weights = weights / weights.mean()
    # Use a fixed upper bound on the Hessian, so that every step improves the fit.
    inv_hessian_bound = np.linalg.inv(
        features.T * weights @ features / 4 + 1e-6 * np.eye(2)
    )
    for _ in range(2_000):
        coef += inv_hessian_bound @ (
            features.T @ (weights * (target - _sigmoid(features @ coef)))
        )
    return round(float(coef[0]), 9), round(float(coef[1]), 9)
