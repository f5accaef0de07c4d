"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from friperie.functions.expressions import ColumnOrName, column
from friperie.sources.scratch import materialize

# Lookups with a few numeric columns are broadcast up to this row count, and shuffled above it.
MAX_BROADCAST_ROWS = 500_000
# Number of 64-bit Bloom filter blocks. The false positive rate is about 1% at ten million members.
FILTER_CELLS = 1 << 21


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def assign_fold(key: ColumnOrName, n_folds: int) -> Column:
    """Assign a deterministic 0-based fold: the CRC-32 of the key as a string, modulo `n_folds`."""
    return crc32(column(key).cast("string").cast("binary")) % n_folds


def stage_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if its row count is small enough.

    Broadcasting avoids shuffling the texts on the other side of the join.
    """
    df = materialize(df, purpose)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate for `lookup` is within the auto-broadcast threshold."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()


def sifted(df: DataFrame, members: DataFrame, key_hash: Column) -> DataFrame:
    """Drop most rows whose 64-bit `key_hash` is not in `members`, with no false negatives.

    This avoids shuffling those rows in a join when `members` is too large to broadcast. A blocked
    Bloom filter of at most `FILTER_CELLS` blocks is broadcast instead.
    """
    block_col = spare_name("cell")
    bits_col = spare_name("bits")
    block = pmod(shiftright(key_hash, 24), lit(FILTER_CELLS)).alias(block_col)
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    flags = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, flag: acc.bitwiseOR(flag), flags)
    bloom = broadcast(members.groupBy(block).agg(bit_or(mask).alias(bits_col)))
    might_match = mask.bitwiseAND(col(bits_col)) == mask
    return (
        df.select("*", block)
        .join(bloom, block_col)
        .filter(might_match)
        .drop(block_col, bits_col)
    )


def shuffled_order(df: DataFrame, key: str, seed: int) -> tuple[Column, list[Column]]:
    """Return a pseudo-random ordering for `with_group_index`, based only on `key` and `seed`."""
    key_hash = xxhash64(lit(seed), key)
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    return shiftright(key_hash, 64 - bucket_bits), [key_hash, col(key)]


def stored_order() -> tuple[Column, list[Column]]:
    """Return the storage order of rows read directly from files, for `with_group_index`."""
    file_name = input_file_name()
    split = struct(length(file_name), file_name, input_file_block_start())
    return split, [monotonically_increasing_id()]


def with_group_index(
    df: DataFrame, group: str, piece: Column, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 0-based row index per group, ordered by `piece` then `order`; neither key may be null.

    A group is never moved to a single partition: each piece numbers its own rows and adds the sizes
    of the preceding pieces as an offset. There is no sampling, so task retries give the same index.
    """
    piece_col, sort_col, offset_col = map(spare_name, ("piece", "rank", "before"))
    df = df.withColumns({piece_col: piece, sort_col: struct(*order)})
    size = count("*")
    running_total = F.sum(size).over(Window.partitionBy(group).orderBy(piece_col))
    offsets = df.groupBy(group, piece_col).agg((running_total - size).alias(offset_col))
    row_number = F.row_number().over(
        Window.partitionBy(group, piece_col).orderBy(sort_col)
    )
    indexed = df.join(offsets.hint("shuffle_hash"), [group, piece_col])
    indexed = indexed.withColumn(name, col(offset_col) + row_number - 1)
    return indexed.select(
        *quote_columns(df.withColumn(name, lit(0)).drop(piece_col, sort_col).columns)
    )


def quote_columns(names: Sequence[str]) -> list[str]:
    """Backtick-quote column names so Spark reads them literally, even if they contain dots."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_class: int,
    key: str,
    text: str,
) -> DataFrame:
    """Sample the `text` and `label` of at most `rows_per_class` documents per class (0 and 1).

    Documents are selected in order of `draw`, a hash of their key. `class_size` is the size of the
    class before sampling. A key with both labels gets label 1; other label values are ignored.
    """
    valid = labels.select(col(key).alias("key"), col(label).cast("int").alias("label"))
    valid = (
        valid.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(col(key).alias("key"), coalesce(text, lit("")).alias("text"))
    valid = materialize(valid.join(texts.select("key").distinct(), "key"), "labels")
    class_sizes = dict(valid.groupBy("label").count().collect())
    negatives, positives = (
        valid.filter(col("label") == value)
        .withColumns(
            {"draw": xxhash64("key"), "class_size": lit(class_sizes.get(value, 0))}
        )
        .orderBy("draw", "key")
        .limit(rows_per_class)
        for value in (0, 1)
    )
    sample = texts.join(stage_lookup(negatives.union(positives), "drawn"), "key")
    return sample.groupBy("draw", "label", "class_size").agg(
        F.min("text").alias("text")
    )
