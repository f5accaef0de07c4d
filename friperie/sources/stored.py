"""Parquet tables with atomic appends and upserts.

Each write goes to a new subfolder and is committed once Spark creates its `_SUCCESS` marker.
Files are never overwritten or deleted, so a job can read a table while writing to it. A write can
have a label, such as a streaming batch ID. Writing the same label again is a no-op, which makes
replays idempotent. A table supports only one writer at a time.

A job can store metadata rows, such as each page's processing status, in the same write as its data
rows. Both are produced in a single pass over the input and committed atomically.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from friperie.functions.expressions import ColumnOrName
from friperie.operators.joins import join_lookup
from friperie.operators.reshape import union_by_name
from friperie.sources import files
from friperie.sources.scratch import staged

log = logging.getLogger(__name__)

NUM_BUCKETS = 16_384
# Column holding the sequence number of the write that produced each scanned row.
WRITE_ID_COLUMN = "stored_write"

_NOTE = "stored_note"
_GONE = "stored_gone"
_PART = "stored_part"
# Data skipping works per row group, so bucketed tables use small row groups.
_BUCKET_ROW_GROUP_BYTES = 16 << 20
_SUCCESS_PATH_PATTERN = re.compile(
    rf"(.*/{WRITE_ID_COLUMN}=([0-9]+)\.([\w-]+)\.[\w-]+)/_SUCCESS"
)
# Matches the label of a write that supersedes all prior writes from the captured ID onwards.
_REPLACES_FROM_PATTERN = re.compile(r"replaces_from_([0-9]+)-")


def generate_write_label(prefix: str = "rows") -> str:
    """Generate a unique write label."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def explode_with_metadata_row(
    df: DataFrame, items: Column, metadata_cols: Sequence[str]
) -> DataFrame:
    """Explode `items` into `pos` and `item`, adding one row of `metadata_cols` per input row."""
    item_count = coalesce(array_size(items), lit(0))
    padded = array_append(coalesce(items, array()), None)
    df = df.withColumn("_count", item_count).select(
        "*", posexplode(padded).alias("pos", "item")
    )
    is_metadata_row = col("pos") == col("_count")
    return df.withColumn(_NOTE, when(is_metadata_row, struct(*metadata_cols))).drop(
        "_count"
    )


def select_with_metadata_row(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` and the metadata struct from the result of `explode_with_metadata_row`."""
    return df.select(*columns, _NOTE)


def filter_metadata_rows(df: DataFrame) -> DataFrame:
    """Return only the metadata rows, with the metadata struct expanded into columns."""
    return df.filter(col(_NOTE).isNotNull()).select(f"{_NOTE}.*")


class CommittedWrite(NamedTuple):
    """The folder, sequence number and label of a committed write."""

    folder: str
    number: int
    label: str


class AppendTable:
    """An append-only table with atomic writes and columns resolved by name.

    `partition_by` columns become partition folders and should have low cardinality. Rows with the
    same `cluster_by` values are colocated, so filters on a high-cardinality column, such as brand,
    can skip data using Parquet statistics without needing a small file for each value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._options: dict[str, object] = {}
        self._listed: list[CommittedWrite] | None = None

    def writes(self) -> list[CommittedWrite]:
        """List the committed writes, oldest first."""
        if self._listed is not None:
            return self._listed
        markers = files.glob(
            self.spark, f"{files.glob_escape(self.path)}/{WRITE_ID_COLUMN}=*/_SUCCESS"
        )
        matches = (
            _SUCCESS_PATH_PATTERN.fullmatch(marker).groups() for marker in markers
        )
        return [
            CommittedWrite(folder, int(write_id), label)
            for folder, write_id, label in matches
        ]

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self.writes())

    def has_write(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self.writes())

    def read(self, with_notes: bool = False) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes."""
        return _strip_storage_metadata(self._scan(self.writes()), with_notes)

    def read_write(self, label: str, with_notes: bool = False) -> DataFrame:
        """Read the rows added by the write with this label."""
        writes = [write for write in self.writes() if write.label == label]
        return _strip_storage_metadata(self._scan(writes), with_notes)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, unless a write with this label has already been committed."""
        label = label or generate_write_label()
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        writes = self.writes()
        if any(write.label == label for write in writes):
            return
        write_id = writes[-1].number + 1 if writes else 0
        folder = f"{self.path}/{WRITE_ID_COLUMN}={write_id:09d}.{label}.{generate_write_label('attempt')}"
        self._write(df, folder, writes)
        writes.append(CommittedWrite(folder, write_id, label))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: wrote %d rows (%s)",
                self.path,
                self.read_write(label).count(),
                label,
            )

    @contextmanager
    def _listed_once(self) -> Iterator[None]:
        previous_cache, self._listed = self._listed, self.writes()
        try:
            yield
        finally:
            self._listed = previous_cache

    def _write(
        self, df: DataFrame, folder: str, prior_writes: Sequence[CommittedWrite]
    ) -> None:
        schema = (
            _merge_schemas(self._schema(prior_writes), df.schema)
            if prior_writes
            else df.schema
        )
        files.write_text(self.spark, f"{folder}/_schema.json", schema.json())
        if self.cluster_by:
            # Unlike a repartition, a rebalance splits a skewed key across as many tasks as needed.
            # Limit each partition folder to a few tasks, or every task would add a small file.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            salt = pmod(F.hash(*self.cluster_by), lit(max(num_partitions // 8, 1)))
            shuffle_cols = (
                [*self.partition_by, "_share"] if self.partition_by else self.cluster_by
            )
            df = (
                df.withColumn("_share", salt)
                .hint("rebalance", *shuffle_cols)
                .drop("_share")
            )
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        writer = (
            df.write.mode("append")
            .partitionBy(*self.partition_by)
            .options(**self._options)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )

    def _schema(self, writes: Sequence[CommittedWrite]) -> StructType:
        schema_json = files.read_text(self.spark, f"{writes[-1].folder}/_schema.json")
        return StructType.fromJson(json.loads(schema_json))

    def _scan(self, writes: Sequence[CommittedWrite]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"no finished write in {self.path}")
        schema = StructType(
            [*self._schema(writes), StructField(WRITE_ID_COLUMN, StringType())]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        folders = [files.glob_escape(write.folder) for write in writes]
        write_id = substring_index(WRITE_ID_COLUMN, ".", 1).cast("bigint")
        return (
            reader.parquet(*folders)
            .select(*schema.names)
            .withColumn(WRITE_ID_COLUMN, write_id)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table in which each write replaces all earlier rows for its keys.

    A key can identify one row, such as a listing, or many, such as a snapshot. An upsert writes
    only the incoming rows. Once there are `max_writes` live writes, the most recent ones are
    compacted into one to limit read amplification.

    If `part_by` is set to an expression over the keys, such as brand, rows are hashed by it into
    `NUM_BUCKETS` buckets. Reading or merging a subset of keys then scans only their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        max_writes: int = 32,
        part_by: ColumnOrName | None = None,
    ):
        super().__init__(
            spark, path, partition_by, cluster_by if part_by is None else [_PART]
        )
        self.keys = keys
        self.max_writes = max_writes
        self._part = None
        if part_by is not None:
            self._part = pmod(xxhash64(part_by), lit(NUM_BUCKETS)).cast("int")
            self._options["parquet.block.size"] = _BUCKET_ROW_GROUP_BYTES

    def read(
        self, with_notes: bool = False, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows for each key, optionally filtered by the key columns in `only`."""
        return _strip_storage_metadata(
            self._newest_rows(self._live_writes(), only), with_notes
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, cleared: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, also deleting previously stored rows for the keys in `cleared`."""
        if cleared is not None:
            tombstones = (
                cleared.select(*self.keys).distinct().withColumn(_GONE, lit(True))
            )
            df = union_by_name(df, tombstones)
        with self._listed_once():
            writes = self._live_writes()
            if len(writes) >= self.max_writes and not self.has_write(label):
                self._fold(self._worth_folding(writes))
            self.append(df, label)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Union `df` with the existing rows for its keys, apply `merge_fn` and upsert the result.

        The keys are staged first, so a small batch filters the table without shuffling it.
        """
        with self._listed_once():
            if not self.exists():
                self.upsert(merge_fn(df), label)
            elif not self.has_write(label):
                with staged(df.select(*self.keys).distinct(), "keys") as batch_keys:
                    self.upsert(
                        merge_fn(union_by_name(self.read(only=batch_keys), df)), label
                    )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, superseding all earlier writes."""
        self.append(df, generate_write_label("replaces_from_0"))

    def compact(self) -> None:
        """Compact the current rows into a single write."""
        self._fold(self._live_writes())

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer need, for cleanup by a retention policy."""
        live_writes = self._live_writes()
        return [write.folder for write in self.writes() if write not in live_writes]

    def _live_writes(self) -> list[CommittedWrite]:
        live_writes = []
        for write in self.writes():
            if label_match := _REPLACES_FROM_PATTERN.match(write.label):
                live_writes = [
                    prior for prior in live_writes if prior.number < int(label_match[1])
                ]
            live_writes.append(write)
        return live_writes

    def _write(
        self, df: DataFrame, folder: str, prior_writes: Sequence[CommittedWrite]
    ) -> None:
        if not prior_writes:
            files.write_text(
                self.spark, f"{folder}/_keys.json", json.dumps(list(self.keys))
            )
        bucketed_df = df if self._part is None else df.withColumn(_PART, self._part)
        super()._write(bucketed_df, folder, prior_writes)

    def _newest_rows(
        self, writes: Sequence[CommittedWrite], only: DataFrame | None = None
    ) -> DataFrame:
        bucket_filter = "true"
        if only is not None and self._part is not None:
            buckets = [
                -1,
                *(bucket for (bucket,) in only.select(self._part).distinct().collect()),
            ]
            bucket_filter = f"{_PART} in ({','.join(map(str, buckets))})"

        def scan_filtered(selected_writes: Sequence[CommittedWrite]) -> DataFrame:
            df = self._scan(selected_writes).filter(bucket_filter)
            if only is None:
                return df
            return join_lookup(
                df, only.distinct(), only.columns, "left_semi", nulls_match=True
            )

        df = scan_filtered(writes)
        if len(writes) > 1:
            latest_write_ids = (
                scan_filtered(writes[1:])
                .groupBy(*self.keys)
                .agg(F.max(WRITE_ID_COLUMN).alias("_newest"))
            )
            df = join_lookup(df, latest_write_ids, self.keys, nulls_match=True)
            df = df.filter(col(WRITE_ID_COLUMN) == coalesce("_newest", WRITE_ID_COLUMN))
        return df.drop(WRITE_ID_COLUMN, "_newest")

    def _worth_folding(self, writes: list[CommittedWrite]) -> list[CommittedWrite]:
        """Select the writes to compact.

        Old writes larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = [files.get_folder_size(self.spark, write.folder) for write in writes]
        start = 0
        while start < len(writes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return writes[start:]

    def _fold(self, writes: Sequence[CommittedWrite]) -> None:
        self.append(
            self._newest_rows(writes),
            generate_write_label(f"replaces_from_{writes[0].number}"),
        )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `AppendTable`, `KeyedTable` or plain Parquet data at `path`."""
    table = AppendTable(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    for keys_path in files.glob(
        spark, f"{files.glob_escape(table.writes()[0].folder)}/_keys.json"
    ):
        table = KeyedTable(spark, path, json.loads(files.read_text(spark, keys_path)))
    return table.read()


def _strip_storage_metadata(df: DataFrame, with_notes: bool) -> DataFrame:
    for marker_col in [_GONE] if with_notes else [_GONE, _NOTE]:
        if marker_col in df.columns:
            df = df.filter(col(marker_col).isNull()).drop(marker_col)
    return df.drop(WRITE_ID_COLUMN, _PART)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising TypeError if a column changes type."""
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        new_type = field.dataType.simpleString()
        if types.get(field.name, new_type) != new_type:
            raise TypeError(
                f"column {field.name} is stored as {types[field.name]}, not {new_type}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )
