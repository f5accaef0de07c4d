"""Set similarity join that matches rows by their words without an all-pairs comparison.

Uses Jaccard similarity: the size of the intersection divided by the size of the union. The search
is exact, so every row with a qualifying candidate gets a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_first
from friperie.sources.scratch import checkpoint

_MAX_DROPPED_WORDS = 2
_MAX_SHORT_SIZE = 16
_PARTNER_ALIASES = {name: f"partner_{name}" for name in ("id", "size", "words", "rest")}


def find_similar(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Match each left row to one right row in its block with similarity of at least `threshold`.

    Both inputs need a unique `id`, a blocking key `block` and an array of `words` without spaces.
    The result has `id`, `block`, `partner_id` and the exact `similarity`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    left = checkpoint(_word_sets(left))
    right = checkpoint(_word_sets(right))
    max_short_size = max(
        size
        for size in range(1, _MAX_SHORT_SIZE + 1)
        if (size - _MAX_DROPPED_WORDS - 1) / size < threshold
    )
    is_short = col("size") <= max_short_size
    pairs = _pairs_by_subset(left.filter(is_short), right.filter(is_short), threshold)
    if not left.unionByName(right).filter(~is_short).isEmpty():
        can_match_long_set = col("size") / (max_short_size + 1) >= threshold
        left = left.filter(can_match_long_set)
        right = right.filter(can_match_long_set)
        pairs = pairs.unionByName(
            _pairs_by_prefix_filter(left, right, threshold, max_short_size)
        )
    return keep_first(pairs, ["id", "block"], [-col("similarity"), "partner_id"])


def _word_sets(df: DataFrame) -> DataFrame:
    df = df.select("id", "block", sort_array(array_distinct("words")).alias("words"))
    return df.withColumn("size", array_size("words")).filter(col("size") > 0)


def _pairs_by_subset(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Match short sets by joining on the subsets formed by dropping up to two words.

    Right sets with the same size and subset are equally good matches, so only one representative
    is kept. Each left subset therefore joins to at most three rows, however common it is.
    """
    representatives = (
        _subsets(right, threshold)
        .groupBy("block", "subset", col("size").alias("partner_size"))
        .agg(F.min("id").alias("partner_id"))
    )
    pairs = join_lookup(
        _subsets(left, threshold), representatives, ["block", "subset"], "inner"
    )
    return _filter_by_similarity(pairs, col("shared"), threshold)


def _subsets(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate every subset large enough to be a set's intersection with a qualifying match."""
    sets = sets.withColumn("_reach", col("size"))
    for _ in range(_MAX_DROPPED_WORDS):
        can_drop = (array_size("words") - 1) / col("size") >= threshold
        # Position 0 drops nothing. Dropping in decreasing position order avoids duplicate subsets.
        positions = sequence(lit(0), when(can_drop, col("_reach")).otherwise(0))
        position = col("_place")
        remaining = array_remove("words", get("words", position - 1))
        sets = sets.withColumn("_place", explode(positions)).withColumns(
            {
                "words": coalesce(remaining, "words"),
                "_reach": greatest(position - 1, lit(0)),
            }
        )
    subset = array_join("words", " ")
    overlap = array_size("words")
    return sets.select(
        "id", "block", "size", subset.alias("subset"), overlap.alias("shared")
    )


def _pairs_by_prefix_filter(
    left: DataFrame, right: DataFrame, threshold: float, max_short_size: int
) -> DataFrame:
    """Find pairs with a long set by prefix filtering: they must share one of their rarest words.

    Each left set first probes an inverted index for representative candidates per word, which
    resolves large clusters of near-duplicates in linear time. Only distinct sets that are still
    unmatched are compared with the remaining candidates.
    """
    distinct_left, distinct_right = (
        checkpoint(_distinct_sets(sets)) for sets in (left, right)
    )
    word_counts = distinct_right.select("block", explode("words").alias("word"))
    word_counts = word_counts.groupBy("block", "word").agg(count("*").alias("uses"))
    probes = _rarest_words(distinct_left, word_counts, threshold)
    index = _rarest_words(distinct_right, word_counts, threshold).withColumnsRenamed(
        _PARTNER_ALIASES
    )
    index = checkpoint(index)
    partners = distinct_right.drop("block").withColumnsRenamed(_PARTNER_ALIASES)

    def verify_pairs(df: DataFrame) -> DataFrame:
        # Deduplicate first so words are joined once per pair, however many rare words it shares.
        pairs = join_lookup(
            df.select("id", "partner_id").distinct(), distinct_left, ["id"]
        )
        overlap = array_size(array_intersect("words", "partner_words"))
        return _filter_by_similarity(
            join_lookup(pairs, partners, ["partner_id"]), overlap, threshold
        )

    # Positional filtering: index entries with the same set size and word position share an upper
    # bound on their overlap with a probe, so a group that cannot qualify is pruned as a whole.
    group_keys = ["block", "word", "partner_size", "partner_rest"]
    candidates = join_lookup(
        probes,
        keep_first(index, group_keys, ["partner_id"]),
        ["block", "word"],
        "inner",
    )
    candidates = candidates.filter(greatest("size", "partner_size") > max_short_size)
    candidates = checkpoint(
        candidates.filter(
            _jaccard_similarity(least("rest", "partner_rest")) >= threshold
        )
    )
    matches = checkpoint(verify_pairs(candidates))
    unmatched = candidates.drop("partner_id").join(matches, "id", "left_anti")
    matches = matches.unionByName(
        verify_pairs(join_lookup(unmatched, index, group_keys, "inner"))
    )
    best_matches = keep_first(matches, ["id"], [-col("similarity"), "partner_id"])
    matches_by_words = distinct_left.join(best_matches.drop("block"), "id").drop(
        "id", "size"
    )
    return join_lookup(left, matches_by_words, ["block", "words"], "inner").drop(
        "words", "size"
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    return sets.groupBy("block", "words", "size").agg(F.min("id").alias("id"))


def _rarest_words(
    sets: DataFrame, word_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return each `word` in a set's rarest-first prefix; `rest` counts it and all later words."""
    set_words = sets.select("id", "block", "size", explode("words").alias("word"))
    words_by_frequency = sort_array(collect_list(struct("uses", "word")))["word"]
    return (
        join_lookup(set_words, word_counts, ["block", "word"])
        .groupBy("id", "block", "size")
        .agg(words_by_frequency.alias("words"))
        .select("id", "block", "size", posexplode("words").alias("place", "word"))
        .withColumn("rest", col("size") - col("place"))
        .filter(col("rest") / col("size") >= threshold)
        .drop("place")
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("partner_size") - overlap)


def _filter_by_similarity(
    pairs: DataFrame, overlap: Column, threshold: float
) -> DataFrame:
    pairs = pairs.select(
        "id", "block", "partner_id", _jaccard_similarity(overlap).alias("similarity")
    )
    return pairs.filter(col("similarity") >= threshold)
