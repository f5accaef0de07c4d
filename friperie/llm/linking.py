"""Link similar members within groups, without enumerating pairs or collecting a large group.

A small group is a single tile, which one task reduces to a spanning forest. In a large group, every
member is first compared with one central member, the hub. Members similar to the hub form the core
and need no pairwise comparison, so any number of near duplicates takes linear time. The remaining
members are split into tiles and compared with every tile of the group, so no link is missed.

A member appears in many tile pairs and often in many groups. Its edge therefore points to the hub
or into its own tile, regardless of the partner tile, so that a connection found repeatedly
deduplicates to one edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from friperie.functions.numbers import ceil_div
from friperie.llm.batches import Columns, lengths_to_bounds, map_batches, unpack
from friperie.llm.frames import stage_lookup
from friperie.llm.odd_sketches import Sketcher, hamming_distance
from friperie.sources.scratch import materialize

TILE_BYTES = 2 << 20
# Per-member overhead on top of its shingles, which also bounds the number of members per tile.
_MEMBER_BYTES = 4 << 10
# The hubs of the large groups are broadcast up to this size, and shuffled beyond it.
_MAX_HUB_BYTES = 32 << 20


class _MemberBatch:
    """The sketches and shingle sets of an Arrow batch of members."""

    def __init__(self, sketcher: Sketcher, sketches: pa.Array, shingles: pa.Array):
        self.percent = sketcher.percent
        self.max_distance = sketcher.max_distance()
        self.sketches = unpack(sketches, np.uint64)[0].reshape(-1, sketcher.bits // 64)
        self.shingles, bounds = unpack(shingles, np.uint64)
        self.bounds = bounds.tolist()

    def confirm(self, left: int, right: int) -> bool:
        """Check exact Jaccard similarity against the threshold. Two empty sets always pass."""
        sets = (
            self.shingles[self.bounds[row] : self.bounds[row + 1]]
            for row in (left, right)
        )
        small, large = sorted(sets, key=len)
        if 100 * len(small) < self.percent * len(large) or not len(large):
            return not len(large)
        overlap = np.count_nonzero(
            large.take(large.searchsorted(small), mode="clip") == small
        )
        return 100 * overlap >= self.percent * (len(small) + len(large) - overlap)

    def roots(
        self, rows: np.ndarray, tiles: np.ndarray, in_core: np.ndarray
    ) -> np.ndarray:
        """Return the component root (lowest connected row) of each row in one or two tiles."""
        root = np.where(in_core, rows[in_core.argmax()], rows)
        sketches = self.sketches[rows]
        is_left = tiles == tiles.min()
        pending = ~is_left if tiles.max() > tiles.min() else is_left.copy()
        for i in np.flatnonzero(is_left):
            pending[i] = False
            candidates = np.flatnonzero(pending & (root != root[i]))
            distance = hamming_distance(sketches[i], sketches[candidates])
            near = np.flatnonzero(distance <= self.max_distance)
            for j in candidates[near[distance[near].argsort()]]:
                if root[j] != root[i] and self.confirm(rows[i], rows[j]):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
        return root


def build_spanning_edges(
    members: DataFrame, sketcher: Sketcher, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return distinct edges `a`, `b` spanning the components formed by similar pairs in each group.

    `members` has one row per `group` and `node`, with the node's `centrality`, `sketch` and
    `shingles`. A pair is similar if its sketches are close and its shingle sets meet the Jaccard
    threshold. If all `shingles` are empty, only the sketches are compared.
    """
    members = materialize(
        members.withColumn("load", length("shingles") + _MEMBER_BYTES), "members"
    )
    hub_score = col("centrality") + pmod(xxhash64("node"), lit(1 << 20)) / (1 << 20)
    groups = members.groupBy("group").agg(
        F.sum("load").alias("total"), max_by("node", hub_score).alias("hub")
    )
    large_groups = stage_lookup(
        groups.filter(col("total") > tile_bytes).drop("total"), "groups"
    )
    small_group_rows = members.join(large_groups, "group", "left_anti")
    small_group_rows = small_group_rows.withColumns(
        {"tile": lit(0), "partner": lit(0), "in_core": lit(False)}
    )
    if large_groups.isEmpty():
        return _sparsify_edges(_build_spanning_forests(small_group_rows, sketcher))

    large_group_rows = materialize(
        _with_core(members.join(large_groups, "group"), sketcher), "crowd"
    )
    hub_edges = large_group_rows.filter("in_core").select(
        col("hub").alias("a"), col("node").alias("b")
    )
    tiled = small_group_rows.unionByName(
        _replicate_to_tile_pairs(large_group_rows, tile_bytes).select(
            small_group_rows.columns
        )
    )
    return _sparsify_edges(_build_spanning_forests(tiled, sketcher).union(hub_edges))


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Link each node and its parents to the smallest parent and deduplicate, preserving components.

    A node has at most one parent per tile pair, and similar nodes share their parents.
    """
    nodes = edges.groupBy("b").agg(
        F.min("a").alias("least"), collect_set("a").alias("parents")
    )
    linked = nodes.select("least", explode(array_append("parents", col("b")))).toDF(
        "a", "b"
    )
    return linked.filter(col("a") != col("b")).distinct()


def _with_core(members: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Add `in_core`: whether a member is similar to its group's `hub`."""

    def is_similar(sketch: pa.Array, shingles: pa.Array, hub: pa.Array) -> pa.Array:
        sketches = pa.concat_arrays([sketch, hub.field("sketch")])
        batch = _MemberBatch(
            sketcher, sketches, pa.concat_arrays([shingles, hub.field("shingles")])
        )
        similar = hamming_distance(*np.split(batch.sketches, 2)) <= batch.max_distance
        for row in np.flatnonzero(similar):
            similar[row] = batch.confirm(row, row + len(sketch))
        return pa.array(similar)

    hubs = members.filter(col("node") == col("hub")).groupBy("group")
    hubs = materialize(
        hubs.agg(F.max(struct("load", "sketch", "shingles")).alias("centre")), "hubs"
    )
    if hubs.agg(F.sum("centre.load")).first()[0] <= _MAX_HUB_BYTES:
        hubs = broadcast(hubs)
    in_core = arrow_udf(is_similar, "boolean")("sketch", "shingles", "centre")
    return members.join(hubs, "group").withColumn("in_core", in_core).drop("centre")


def _replicate_to_tile_pairs(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each member a `tile` and replicate it for every `partner` tile to compare against.

    Core members are already connected to their hub, so their `node` is replaced by the hub.
    """
    in_core = col("in_core")
    outer_tiles = col("outer_tiles")
    core_tiles = col("core_tiles")
    tile_counts = members.groupBy("group").agg(
        ceil_div(F.sum(when(~in_core, col("load"))), tile_bytes).alias("outer_tiles"),
        ceil_div(F.sum(when(in_core, col("load"))), tile_bytes).alias("core_tiles"),
    )
    members = members.join(
        stage_lookup(tile_counts.filter(outer_tiles > 0), "tiles"), "group"
    )
    node_hash = xxhash64("node")
    tile = when(in_core, outer_tiles + pmod(node_hash, core_tiles)).otherwise(
        pmod(node_hash, outer_tiles)
    )
    partners = sequence(
        lit(0), when(in_core, outer_tiles).otherwise(outer_tiles + core_tiles) - 1
    )
    node = when(in_core, col("hub")).otherwise(col("node"))
    tiled = members.withColumn("tile", tile).withColumn("node", node)
    return tiled.withColumn("partner", explode(partners))


def _build_spanning_forests(tiled: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Build a spanning forest for each tile pair, including tiles paired with themselves."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tile_pairs = batch.column("members")
            *fields, sketches, shingles = tile_pairs.flatten().flatten()
            is_outer, nodes, tiles = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            members = _MemberBatch(sketcher, sketches, shingles)
            root = np.arange(len(nodes))
            bounds = lengths_to_bounds(tile_pairs.value_lengths().to_numpy()).tolist()
            for rows in map(slice, bounds, bounds[1:]):
                root[rows] = members.roots(root[rows], tiles[rows], ~is_outer[rows])
            parents = nodes[_parents(root, is_outer[root] & (tiles != tiles[root]))]
            has_parent = parents != nodes
            yield {"a": parents[has_parent], "b": nodes[has_parent]}

    # Core members sort first, which makes the hub the root of its component.
    member = struct(
        (~col("in_core")).alias("is_outer"), "node", "tile", "sketch", "shingles"
    )
    pair_key = ["group", least("tile", "partner"), greatest("tile", "partner")]
    tile_pairs = tiled.repartition(*pair_key).groupBy(*pair_key)
    tile_pairs = tile_pairs.agg(sort_array(collect_list(member)).alias("members"))
    return map_batches(tile_pairs.select("members"), "a bigint, b bigint", build_edges)


def _parents(root: np.ndarray, is_cross_tile: np.ndarray) -> np.ndarray:
    """Return each row's parent: its `root`, which cross-tile rows reach via the first such row."""
    _, first_rows, branch_ids = np.unique(
        2 * root + is_cross_tile, return_index=True, return_inverse=True
    )
    parents = first_rows[branch_ids]
    parents[first_rows] = root[first_rows]
    return parents
