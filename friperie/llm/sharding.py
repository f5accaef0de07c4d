"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL functions.

A key's shard depends only on the key and the shard count, so no lookup table is needed. Growing
from n to m shards moves the minimum fraction of keys, 1 - n/m, and only into the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from friperie.functions.expressions import ColumnOrName, let
from friperie.llm.frames import shuffled_order, stored_order, with_group_index

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
# A key jumps about ln(num_shards) times. The chance of reaching this cap is far below 1 in 2**64.
_MAX_JUMPS = 128


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard, matching the published algorithm."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit number, not {num_shards}"
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            stride = lit(float(1 << 31)) / (shiftrightunsigned(state, 33) + 1)
            return _jump_state(
                state, acc["target"], floor((acc["target"] + 1) * stride)
            )

        return when(
            acc["target"] < num_shards, let(_advance_lcg(acc["state"]), advance)
        ).otherwise(acc)

    zero = lit(0).cast("bigint")
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(jumps, _jump_state(seed, zero, zero), jump)["shard"].cast("int")


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    shuffle_by: str | None = None,
    seed: int = 0,
    keep_order: bool = False,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `seed` and the `shuffle_by` column, which defaults to the key;
    pass a unique column if the key is heavily skewed. With `keep_order`, rows read directly from
    files keep their file order. A whole shard is never collected into a single task.

    Rows with equal or null keys share a shard and get distinct slots. Empty input returns an empty
    result. Other columns pass through, but existing `shard` or `slot` columns are replaced.
    """
    bucket, order = (
        stored_order() if keep_order else shuffled_order(df, shuffle_by or key, seed)
    )
    return with_group_index(
        df.withColumn("shard", shard_for_key(key, num_shards)),
        "shard",
        bucket,
        order,
        "slot",
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`."""
    df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return df.filter(col("shard") != col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset with one `shard=N` partition per shard, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _jump_state(state: Column, shard: Column, target: Column) -> Column:
    return struct(state.alias("state"), shard.alias("shard"), target.alias("target"))


def _advance_lcg(state: Column) -> Column:
    """Compute `state * _MULTIPLIER + 1` mod 2**64 in 32-bit halves to avoid ANSI mode overflow."""
    # Treat the multiplier's low half as signed, so that every product fits in 63 bits.
    high_factor = (_MULTIPLIER + (1 << 31)) >> 32
    low_factor = _MULTIPLIER - (high_factor << 32)
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(_LOW_32_MASK) + (
        low * high_factor
    ).bitwiseAND(_LOW_32_MASK)
    new_high = shiftleft(shiftright(product, 32) + cross_terms, 32)
    return new_high.bitwiseOR(product.bitwiseAND(_LOW_32_MASK))
