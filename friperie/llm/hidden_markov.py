"""A hidden Markov language model, trained with Baum-Welch on the whole corpus.

Tokens are words, with ASCII letters lower-cased, plus an end token after each text. Latent states
emit symbols. The most frequent words have dedicated symbols. Every other word maps to the symbol
for its shape (a hash of its first and last bytes) and gets an add-one smoothed share of that
symbol's probability, based on its exact corpus count. This keeps the broadcast tables at a fixed
size while still modelling every word.

In each training step, tasks compute expected counts for their partitions and Spark sums them. The
first pass updates the model after each mini-batch of the corpus (stepwise EM: Liang and Klein,
2009), which converges in far fewer passes. Later passes are standard Baum-Welch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from friperie.llm.batches import (
    Columns,
    lengths_to_bounds,
    map_batches,
    pack,
    segment_sums,
    iter_slices,
    text_slices,
    unpack,
    with_text_columns,
)
from friperie.llm.chains import SequenceLayout, forward_backward, forward_log10
from friperie.llm.hash_table import HashTable
from friperie.llm.words import Words, hash_strings, mix_bits, split_words
from friperie.sources.scratch import create_scratch_folder, materialize, write_and_read

SHAPES = 2_048
# Training splits texts into segments of this many tokens to bound memory use. Scoring does not.
SEGMENT = 256
# Weight, in tokens, of the prior that smooths each state's emissions towards the overall distribution.
_EMISSION_PRIOR = 500.0
_COUNTING_SLICE_BYTES = 8 << 20


class Vocabulary(NamedTuple):
    """The `counts` of all words (`word`, `shape`, `count`), plus the lookup data that tasks need.

    `frequent` holds the most frequent words, by descending count. Tasks look these up in memory;
    other words are joined to `counts`. The first `own_symbols` frequent words get dedicated symbols.
    """

    counts: DataFrame
    frequent: pa.Table
    own_symbols: int
    # Token and distinct word counts per symbol: shape symbols first, then dedicated word symbols.
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition (row-normalised) and emission (column-normalised) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """The number of hidden `states`, first-pass mini-batches (`parts`) and later `full_passes`."""

    states: int = 16
    parts: int = 8
    full_passes: int = 1
    seed: int = 0


def count_words(
    docs: DataFrame,
    own_symbols: int = 14_336,
    frequent_words: int = 1 << 19,
    text: str = "text",
) -> Vocabulary:
    """Count all tokens in `docs`. `frequent_words` caps the broadcast without affecting results."""
    if not 0 <= own_symbols <= min(frequent_words, (1 << 16) - SHAPES):
        raise ValueError(
            "own_symbols must fit among the frequent words, and symbols into 16 bits"
        )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for tokens in map(
                _tokenize, text_slices(batch.column(0), _COUNTING_SLICE_BYTES)
            ):
                words = tokens.vocabulary
                yield {
                    "word": words,
                    "shape": _hash_word_shapes(words),
                    "count": np.bincount(tokens.codes),
                }

    counts = map_batches(
        docs.select(text), "word string, shape smallint, count bigint", count_tokens
    )
    counts = materialize(
        counts.groupBy("word", "shape").agg(F.sum("count").alias("count")), "words"
    )

    histogram = counts.groupBy("count").agg(count("*")).orderBy(desc("count"))
    freqs, n_words = (
        col.to_numpy() for col in histogram.limit(frequent_words + 1).toArrow().columns
    )
    cum_words = n_words.cumsum()
    max_rare_count = int(freqs[cum_words > frequent_words].max(initial=0))
    frequent = counts.filter(F.col("count") > max_rare_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    # A word seen only once carries no more information about the states than its shape does.
    dedicated = frequent[
        : int(cum_words[(cum_words <= own_symbols) & (freqs > 1)].max(initial=0))
    ]

    shapes = counts.groupBy("shape").agg(F.sum("count"), count("*")).toArrow()
    totals = []
    dedicated_counts = dedicated["count"].to_numpy()
    for col_idx, dedicated_totals in (
        (1, dedicated_counts),
        (2, np.ones_like(dedicated_counts)),
    ):
        shape_totals = np.zeros(SHAPES, np.int64)
        shape_totals[shapes["shape"].to_numpy()] = shapes.column(col_idx).to_numpy()
        np.subtract.at(shape_totals, dedicated["shape"].to_numpy(), dedicated_totals)
        totals.append(np.concatenate([shape_totals, dedicated_totals]))
    return Vocabulary(counts, frequent, len(dedicated), *totals)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_train: Column,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode the texts as symbols and stage them, to avoid tokenizing again on every pass.

    Rows matching `is_train` are hash-partitioned into `config.parts` parts; the rest go to part -1.
    """
    counts = vocabulary.frequent["count"].to_numpy()
    own_symbols = vocabulary.own_symbols
    word_index = HashTable.of_places(
        hash_strings(vocabulary.frequent["word"].combine_chunks())
    )
    log_counts = np.append(np.log10(counts + 1.0), 0)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(word_index), log_counts)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        (words, codes, bounds), (table, log_freqs) = _tokenize(texts), broadcast.value
        rank = HashTable(*table).get(hash_strings(words), missing=-1)
        symbol = np.where(
            (rank >= 0) & (rank < own_symbols), rank + SHAPES, _hash_word_shapes(words)
        )
        is_rare = (rank < 0)[codes]
        rare = words.take(codes[is_rare])
        return {
            "symbols": pack(symbol.astype(np.uint16)[codes], bounds),
            "n_tokens": np.diff(bounds),
            "frequent_logs": segment_sums(log_freqs[rank][codes], bounds),
            "rare": pa.ListArray.from_arrays(
                lengths_to_bounds(segment_sums(is_rare, bounds)), rare
            ),
        }

    part = when(is_train, pmod(xxhash64(key), lit(config.parts))).otherwise(-1)
    df = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), part.alias("part")
    )
    schema = "symbols binary, n_tokens bigint, frequent_logs double, rare array<string>"
    df = with_text_columns(df, "text", schema, encode_batch).drop("text")
    df = df.withColumns({"row": monotonically_increasing_id(), "n_rare": size("rare")})
    return write_and_read(
        df, f"{create_scratch_folder(docs.sparkSession, 'symbols')}/rows", ["part"]
    )


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> HiddenMarkovModel:
    """Run Baum-Welch on all training texts, starting from random emissions.

    Initially, half of the states favour self-transitions, like languages or topics, and the rest
    alternate in pairs, like word classes. With uniform transitions, training would barely progress.
    """
    n_states = config.states
    rng = np.random.default_rng(config.seed)
    prior = (vocabulary.symbol_tokens + 1.0) / (vocabulary.symbol_tokens + 1.0).sum()
    emission = prior[:, None] * rng.gamma(1.0, size=(len(prior), n_states))
    successor = np.arange(n_states)
    successor[: n_states // 4 * 2] ^= 1
    model = _build_normalised_model(
        np.ones(n_states), 1 + 9 * n_states * np.eye(n_states)[successor], emission
    )

    counts = 0.0
    for part in range(config.parts):
        # Decay the counts from earlier, less accurate models.
        counts = counts * part / (part + 4) + _expected_counts(
            encoded.filter(f"part = {part}"), model
        )
        model = _estimate_model(counts, prior)
    for _ in range(config.full_passes):
        model = _estimate_model(
            _expected_counts(encoded.filter("part >= 0"), model), prior
        )
    return model


def score(
    encoded: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Return `key`, `held_out`, `n_tokens`, `n_known`, `train_tokens` and two scores per text.

    `score` is the model's exact log10 probability of the whole text, summed over all state paths.
    `base_score` is the log10 probability under an add-one smoothed unigram baseline.
    """
    # A word's probability within its symbol is (count + 1) / size, and each shape reserves mass for
    # an unknown word. The forward algorithm applies the sizes, and `log_counts` the counts.
    sizes = vocabulary.symbol_tokens + vocabulary.symbol_words
    sizes[:SHAPES] += 1
    tables = model.start, model.transition, model.emission / sizes[:, None]
    broadcast = encoded.sparkSession.sparkContext.broadcast(tables)

    def compute_log_likelihood(packed: pa.Array) -> pa.Array:
        batches = (unpack(chunk, np.uint16) for chunk in iter_slices(packed, 4 << 20))
        sums = [
            segment_sums(forward_log10(*batch, *broadcast.value), batch[1])
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *sums]))

    train_tokens = int(vocabulary.symbol_tokens.sum())
    vocab_size = int(vocabulary.symbol_words.sum())
    rare = encoded.select("row", explode("rare").alias("word")).join(
        vocabulary.counts, "word"
    )
    rare = rare.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(F.col("count") + 1)).alias("rare_logs"),
    )
    df = encoded.withColumn(
        "paths", arrow_udf(compute_log_likelihood, "double")("symbols")
    )
    df = df.drop("symbols", "rare").join(rare, "row", "left")
    log_counts = F.col("frequent_logs") + coalesce("rare_logs", lit(0.0))
    return df.select(
        "key",
        (F.col("part") < 0).alias("held_out"),
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + coalesce("rare_known", lit(0))).alias(
            "n_known"
        ),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * np.log10(train_tokens + vocab_size + 1).item()
        ).alias("base_score"),
        (log_counts + F.col("paths")).alias("score"),
    )


def score_corpus(
    docs: DataFrame,
    is_train: Column,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    **vocabulary_sizes: int,
) -> DataFrame:
    """Train on the rows matching `is_train`, then score all rows as described in `score`.

    A null text or one with no words consists of just the end token. Rows where `is_train` is null
    are held out. Duplicate rows are each counted and scored, with or without a key. With no
    training rows, all tokens are unknown and all shapes are equally likely. Only the named columns
    are read, and empty input gives an empty result.
    """
    vocabulary = count_words(docs.filter(is_train), text=text, **vocabulary_sizes)
    encoded = encode(docs, vocabulary, is_train, config, key, text)
    model = train(encoded, vocabulary, config)
    return score(encoded, vocabulary, model).withColumnRenamed("key", key)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts)).with_end()


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte. Shape 0 is reserved for the end token."""
    raw, bounds = unpack(words)
    first, last = bounds[:-1], bounds[1:] - 1
    raw = np.append(raw, np.uint8(0)).astype(np.uint64)
    affixes = (
        raw[first] << np.uint64(16)
        | raw[np.minimum(first + 1, last)] << np.uint64(8)
        | raw[last]
    )
    return np.where(
        last < first, 0, 1 + mix_bits(affixes) % np.uint64(SHAPES - 1)
    ).astype(np.int16)


def _expected_counts(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Return expected emission, incoming transition and start counts (rows) per state (columns)."""
    n_symbols, n_states = model.emission.shape
    shape = (n_symbols + n_states + 1, n_states)
    cols = [f"state_{i}" for i in range(n_states)]
    tables = tuple(table.astype(np.float32) for table in model)
    broadcast = encoded.sparkSession.sparkContext.broadcast(tables)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts, (start, transition, emission) = np.zeros(shape), broadcast.value
        for packed in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.column(0), 1 << 19)
        ):
            symbols, bounds = unpack(packed, np.uint16)
            offsets = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
            layout = SequenceLayout(
                np.append(np.flatnonzero(offsets % SEGMENT == 0), len(symbols))
            )
            symbols = symbols[layout.order].astype(np.intp)
            expected = forward_backward(
                layout, start, transition, emission.take(symbols, axis=0)
            )
            for state, weights in enumerate(expected.states.T):
                counts[:n_symbols, state] += np.bincount(symbols, weights, n_symbols)
            counts[n_symbols:] += np.vstack([expected.moves, expected.first])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield {
            "entry": nonzero_rows,
            **dict(zip(cols, counts[nonzero_rows].T.astype(np.float32))),
        }

    schema = ", ".join(["entry int", *(f"{name} float" for name in cols)])
    totals = (
        map_batches(encoded.select("symbols"), schema, run_e_step)
        .groupBy("entry")
        .sum(*cols)
    )
    entries, *state_counts = (column.to_numpy() for column in totals.toArrow().columns)
    broadcast.destroy()
    counts = np.zeros(shape)
    counts[entries] = np.column_stack(state_counts)
    return counts


def _estimate_model(counts: np.ndarray, prior: np.ndarray) -> HiddenMarkovModel:
    emissions, transitions, starts = np.split(counts, [len(prior), len(counts) - 1])
    return _build_normalised_model(
        starts[0] + 1, transitions + 0.1, emissions + _EMISSION_PRIOR * prior[:, None]
    )


def _build_normalised_model(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> HiddenMarkovModel:
    row_sums = transition.sum(axis=1, keepdims=True)
    return HiddenMarkovModel(
        start / start.sum(), transition / row_sums, emission / emission.sum(axis=0)
    )
