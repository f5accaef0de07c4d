"""Apply vectorized functions to text in size-bounded slices, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from friperie.llm.frames import spare_name

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 2 << 20
# Fixed overhead added to each row's size, which also caps the number of rows per slice.
_ROW_BYTES = 256
# Estimated size of a list element, including its associated columns and intermediate arrays.
_ITEM_BYTES = 64


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a null-free array into consecutive slices of about `slice_bytes`, keeping values whole."""
    return _slice_by_size(
        values, pc.binary_length(values).to_numpy().astype(np.int64), slice_bytes
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split texts with `iter_slices`, treating nulls as empty strings."""
    return iter_slices(texts.cast(pa.string()).fill_null(""), slice_bytes)


def list_slices(lists: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of numeric lists into slices, like `iter_slices`."""
    return _slice_by_size(
        lists,
        lists.value_lengths().to_numpy().astype(np.int64) * _ITEM_BYTES,
        slice_bytes,
    )


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    func: Callable[..., Columns],
    *extra_cols: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each slice of texts.

    Existing columns with the same name are replaced. `func` receives only `text_col` and `extra_cols`.
    """
    return with_sliced_columns(docs, [text_col, *extra_cols], schema, func, text_slices)


def with_sliced_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    func: Callable[..., Columns],
    slicer: Callable[[pa.Array], Iterator[pa.Array]],
) -> DataFrame:
    """Like `with_text_columns`, for any `input_cols`. All are split where `slicer` splits the first."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches, start = [], 0
        for main_slice in slicer(columns[0]):
            extra_slices = (col.slice(start, len(main_slice)) for col in columns[1:])
            batches.append(
                _to_record_batch(func(main_slice, *extra_slices), arrow_schema)
            )
            start += len(main_slice)
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    batch_udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = spare_name("found")
    docs = docs.withColumn(result_col, batch_udf(*input_cols))
    return docs.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return a DataFrame with `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of `values` between consecutive `bounds` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack(packed: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a null-free binary or string array. Inverse of `pack`."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to zero."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def _slice_by_size(
    values: pa.Array, sizes: np.ndarray, slice_bytes: int
) -> Iterator[pa.Array]:
    cumulative_bytes = (sizes + _ROW_BYTES).cumsum()
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // slice_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )
