"""Group near-duplicate documents using MinHash LSH and odd sketches.

1. Documents with identical shingle sets are collapsed into one node, however many there are.
2. Nodes that share an LSH band are candidates, and are clustered by odd sketch distance.
3. Texts are re-read only for clustered nodes. Within a cluster, pairs with close sketches are
   verified on their full shingle sets, and the verified edges define the groups.

Texts and shingle sets are thus never shuffled for unclustered candidates, and no final edge relies
on an estimate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    xxhash64,
)

from friperie.llm.batches import Columns, lengths_to_bounds, pack, with_text_columns
from friperie.llm.frames import stage_lookup, quote_columns
from friperie.llm.linking import TILE_BYTES, build_spanning_edges
from friperie.llm.odd_sketches import SKETCH_SCHEMA, Sketcher
from friperie.operators.components import connected_components
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import materialize


def find_duplicate_groups(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    key: str = "doc_id",
    text: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the integer key, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest key reachable through a chain of similar texts, and the document
    with that key is `kept`. A text that is null or has no words has no shingles and forms its own
    group. Duplicate rows get the same result. A row with a null key is never linked and is kept,
    with a null group. Texts are never truncated. Only the `key` and `text` columns are read, and
    empty input gives an empty result.
    """
    texts = docs.select(col(key).cast("bigint").alias("doc"), col(text).alias("text"))
    sketched = with_text_columns(texts, "text", SKETCH_SCHEMA, sketcher.describe).drop(
        "text"
    )
    sketched = materialize(sketched, "sketches")
    can_link = (col("n_shingles") > 0) & col("doc").isNotNull()
    nodes, duplicate_edges = _collapse_exact_duplicates(sketched.filter(can_link))

    candidates = materialize(_find_lsh_candidates(nodes), "candidates")
    bucket_members = candidates.withColumns(
        {"group": explode("buckets"), "shingles": lit(b"")}
    )
    candidate_edges = build_spanning_edges(
        bucket_members.drop("buckets"), sketcher, tile_bytes
    )
    clusters = connected_components(candidate_edges)
    cluster_members = _with_shingles(texts, clusters.toDF("node", "group"), sketcher)
    cluster_members = cluster_members.join(candidates.drop("buckets"), "node")
    verified_edges = build_spanning_edges(cluster_members, sketcher, tile_bytes)

    groups = materialize(
        connected_components(verified_edges.union(duplicate_edges)), "groups"
    )
    canonical_ids = groups.groupBy("component").agg(F.min("node").alias("leader"))
    canonical_ids = join_lookup(groups, canonical_ids, ["component"], "inner").select(
        "node", "leader"
    )
    rows = join_lookup(
        sketched.select(col("doc").alias("node"), "n_shingles"), canonical_ids, ["node"]
    )
    canonical_id = coalesce("leader", "node")
    return rows.select(
        col("node").alias(key),
        "n_shingles",
        canonical_id.alias("component_id"),
        canonical_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that `groups` keeps, with all their columns, deduplicated by key."""
    key_stats = groups.filter(col(key).isNotNull()).groupBy(col(key).alias("doc"))
    key_stats = key_stats.agg(count("*").alias("rows"), F.min("kept").alias("kept"))
    flagged_keys = materialize(
        key_stats.filter((col("rows") > 1) | ~col("kept")), "unusual"
    )
    duplicate_keys = stage_lookup(
        flagged_keys.filter("kept").select("doc").toDF(key), "repeated"
    )
    deduplicated = docs.join(
        stage_lookup(flagged_keys.select("doc").toDF(key), "unusual"), key, "left_anti"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            docs.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduplicated.select(*quote_columns(docs.columns))


def _collapse_exact_duplicates(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-keyed document per shingle set, and edges `a`, `b` to its duplicates."""
    canonical_docs = sketched.groupBy("fingerprint").agg(
        F.min("doc").alias("a"), count("*").alias("size")
    )
    duplicates = join_lookup(
        sketched, canonical_docs.filter(col("size") > 1), ["fingerprint"], "inner"
    )
    edges = duplicates.select("a", col("doc").alias("b")).filter(col("a") != col("b"))
    edges = materialize(edges, "copies")
    duplicate_ids = stage_lookup(edges.select(col("b").alias("doc")), "later")
    return (
        sketched.join(duplicate_ids, "doc", "left_anti").withColumnRenamed(
            "doc", "node"
        ),
        edges,
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a band, with their `buckets`, `sketch` and `centrality`.

    Similar nodes collide in many bands, so buckets with identical members are deduplicated.
    The node with the most collisions is treated as the most central in its group.
    """
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    buckets = buckets.filter(col("size") > 1).groupBy("size", "first", "members")
    buckets = buckets.agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    candidates = entries.join(stage_lookup(buckets, "buckets"), "bucket").groupBy(
        "node"
    )
    candidates = candidates.agg(
        collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    return candidates.join(nodes.select("node", "sketch").distinct(), "node")


def _with_shingles(
    texts: DataFrame, clusters: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Add the full set of `shingles` to every `node` in `clusters`."""

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = sketcher.shingle_sets(texts)
        return {
            "shingles": pack(
                np.concatenate(sets), lengths_to_bounds(list(map(len, sets)))
            )
        }

    clusters = stage_lookup(clusters, "clusters")
    clustered_texts = texts.withColumnRenamed("doc", "node").join(clusters, "node")
    return with_text_columns(
        clustered_texts.distinct(), "text", "shingles binary", compute_shingles
    ).drop("text")
