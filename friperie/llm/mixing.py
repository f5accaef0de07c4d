"""Mix sources in proportionate-fair order (Baruah et al., 1996), using only Spark SQL functions.

Each source's documents are shuffled and split into blocks, and the mixture is a sequence of slots
holding one block each. Block k (zero-based) of a source with weight w is released at slot
floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released block
with the earliest deadline. No deadline is ever missed, so after any t slots a source's block count
differs from w * t by less than one.

Every block of every source is scheduled using integer arithmetic on the weights' decimal digits,
so this bound holds regardless of how small a weight is or how long the mixture is.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    try_multiply,
    when,
)

from friperie.functions.expressions import constant
from friperie.functions.numbers import ceil_div, floor_div, is_finite
from friperie.llm.deadlines import earliest_deadline_first
from friperie.llm.frames import (
    stage_lookup,
    quote_columns,
    shuffled_order,
    spare_name,
    with_group_index,
)
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import materialize

_NO_LANE = -1
# Digits in the largest weight once scaled to an integer. A double has 17; a product may have 38.
_WEIGHT_DIGITS = 22
# Blocks are generated in chunks of this size to spread a large source across tasks.
_RUN_BLOCKS = 4_096


def weight_table(spark: SparkSession, weights: Mapping[str | None, float]) -> DataFrame:
    """Convert target weights to a DataFrame of `source` and `weight`."""
    entries = [
        {"source": source, "weight": float(weight)}
        for source, weight in weights.items()
    ]
    return spark.range(1).select(
        inline(constant(entries, "array<struct<source:string,weight:double>>"))
    )


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, source: str = "source"
) -> DataFrame:
    """Compute target weights that downweight large sources without oversampling any source.

    Up to the mean source size, the weight is the document count. Above it, the weight grows only
    with the count raised to `exponent`.
    """
    sizes = materialize(docs.groupBy(col(source).alias("source")).count(), "sources")
    size = col("count")
    mean = sizes.agg(avg("count")).scalar()
    return sizes.select(
        "source", least(size, mean * (size / mean) ** exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign each document a position in a mixture that follows `weights` (`source`, `weight`).

    Adds the source's `target_share`, the document's `epoch` and `block`, the block's `release`,
    `deadline` and `slot`, the document's `position` (the sort key), and `in_mixture`. The mixture
    ends at the first slot whose source is exhausted after `epochs` passes. The result has one row
    per document and epoch; rows past the end still get slots, but are not `in_mixture`. Only a
    source's last block can be partial.

    Null is treated as a regular source, and duplicate rows count as separate documents. Documents
    whose source has no positive weight get nulls and are not `in_mixture`. Weights of absent sources
    are ignored, and weights so skewed that positions would overflow 64 bits raise `ValueError`.
    Deadline ties are broken by source name. Empty input gives an empty result. Other columns pass
    through, except that those with the same name as an added column are overwritten.
    """
    if min(block_size, epochs) < 1:
        raise ValueError("block_size and epochs must be at least 1")
    lanes = materialize(
        _assign_lanes(
            _source_sizes_and_weights(docs, weights, source), block_size, epochs
        ),
        "lanes",
    )

    source_col, lane_col, index_col, block_col, stats_col, timing_col = map(
        spare_name, ("source", "lane", "place", "block", "plan", "timing")
    )
    lane_lookup = lanes.select("source", "lane", struct("size", "share")).toDF(
        source_col, lane_col, stats_col
    )
    rows = join_lookup(
        docs.withColumn(source_col, col(source)),
        lane_lookup,
        [source_col],
        nulls_match=True,
    )
    rows = rows.withColumn(lane_col, coalesce(lane_col, lit(_NO_LANE)))
    rows = with_group_index(rows, lane_col, *shuffled_order(rows, key, seed), index_col)
    rows = rows.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    seq_num = col(index_col) + col("epoch") * coalesce(col(stats_col)["size"], lit(0))

    slots = stage_lookup(
        _schedule_blocks(lanes, block_size).toDF(lane_col, block_col, timing_col),
        "timings",
    )
    rows = rows.withColumn(block_col, floor_div(seq_num, block_size)).join(
        slots, [lane_col, block_col], "left"
    )
    slot = col(timing_col)["slot"]
    added_cols = {
        "target_share": col(stats_col)["share"],
        "epoch": col("epoch"),
        "block": when(slot.isNotNull(), col(block_col)),
        "release": col(timing_col)["release"],
        "deadline": col(timing_col)["deadline"],
        "slot": slot,
        "position": slot * block_size + seq_num % block_size,
        "in_mixture": coalesce(col(timing_col)["in_mixture"], lit(False)),
    }
    passthrough_cols = quote_columns(docs.drop(*added_cols).columns)
    return rows.select(
        *passthrough_cols,
        *(value.alias(column) for column, value in added_cols.items()),
    )


def mixture(
    docs: DataFrame,
    weights: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    **options: int,
) -> DataFrame:
    """Return only the documents in the mixture, sorted by position, with their original columns."""
    rows = docs.select(col(key).alias("key"), col(source).alias("source"), struct("*"))
    mixed = mix_sources(
        rows.toDF("key", "source", "row"), weights, key="key", **options
    )
    return mixed.filter("in_mixture").orderBy("position").select("row.*")


def _source_sizes_and_weights(
    docs: DataFrame, weights: DataFrame, source: str
) -> DataFrame:
    """Return each source's `size` and its weight scaled to integer `units`."""
    sizes = docs.groupBy(col(source).alias("source")).agg(count("*").alias("size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weights = weights.filter((col("weight") > 0) & is_finite("weight"))
    sources = materialize(
        join_lookup(sizes, weights, ["source"], "inner", nulls_match=True), "weights"
    )
    # Shifting the decimal point in the string preserves ratios like 0.1 to 0.3; multiplying may not.
    scientific_parts = split(format_string("%.16e", "weight"), "e")
    mantissa = scientific_parts[0]
    exponent = scientific_parts[1].cast("int")
    shift = _WEIGHT_DIGITS - 1 - sources.agg(F.max(exponent)).scalar()
    units = concat_ws("e", mantissa, exponent + shift).cast("decimal(38,0)")
    return sources.select("source", "size", units.alias("units"))


def _assign_lanes(sources: DataFrame, block_size: int, epochs: int) -> DataFrame:
    """Add each source's `lane` (zero-based index by name), `blocks` and `share` of the `total`."""
    sorted_sources = sort_array(collect_list(struct("*")))
    aggregated = sources.agg(
        sorted_sources.alias("lanes"), F.sum("units").alias("total")
    )
    lanes = aggregated.select("total", posexplode("lanes").alias("lane", "of"))
    lanes = lanes.select(col("lane").cast("bigint"), "of.*", "total")
    share = col("units").cast("double") / col("total").cast("double")
    blocks = ceil_div(col("size") * epochs, block_size)
    return lanes.withColumns({"blocks": blocks, "share": share})


def _schedule_blocks(lanes: DataFrame, block_size: int) -> DataFrame:
    """Schedule all blocks and return the `timing` for each `lane` and `block`."""
    # Schedule one extra sentinel block per lane; the earliest sentinel ends the mixture.
    padded_blocks = col("blocks") + 1
    overflows = padded_blocks * block_size >= col("share") * 2.0**62
    overflows |= try_multiply(padded_blocks, "total").isNull()
    n_blocks, n_lanes, has_overflow = lanes.agg(
        F.sum(padded_blocks), count("*"), bool_or(overflows)
    ).first()
    if has_overflow:
        raise ValueError("the weights are too uneven for positions of 64 bits")

    starts = sequence(lit(0), "blocks", lit(_RUN_BLOCKS))
    chunks = lanes.withColumn("start", explode(starts))
    n_partitions = int(lanes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_ids = sequence("start", least(col("start") + _RUN_BLOCKS - 1, "blocks"))
    blocks = chunks.repartition(n_partitions, "lane", "start").withColumn(
        "block", explode(block_ids)
    )
    block = col("block")
    total = col("total")
    units = col("units")
    release = floor_div(block * total, units)
    deadline = ceil_div((block + 1) * total, units)
    blocks = blocks.withColumns({"release": release, "deadline": deadline})

    slots = materialize(
        earliest_deadline_first(blocks, n_blocks or 0, n_lanes), "slots"
    )
    sentinels = slots.join(
        lanes.select("lane", col("blocks").alias("block")), ["lane", "block"]
    )
    in_mixture = col("slot") < sentinels.agg(F.min("slot")).scalar()
    timing = struct("release", "deadline", "slot", in_mixture.alias("in_mixture"))
    return slots.select("lane", "block", timing.alias("timing"))
