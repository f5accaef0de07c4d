"""Flatten JSON response items with an unknown schema into paths and values.

Object keys are appended to the path, as are the indexes of a list of multiple objects. A list with
a single object is unwrapped. A list of strings is joined, an empty list becomes null, and any other
list yields its first element unchanged. If paths collide, the last value is kept. Invalid JSON or a
response without an `items` array yields no items, and non-object items yield no paths.

This is implemented as a Python Arrow UDF. Spark's variant type sorts object keys, which loses the
order needed to resolve path collisions, and it would need one pass per nesting level.
The output is several times larger than the input, so it is returned to Spark in small chunks.
Input batches are also kept small, unless the session already configures a batch size.
Arrays are built from buffers because `pa.array` would import pandas in every worker.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

LIST_SEPARATOR = "; "

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_CHUNK_BYTES = 1 << 20
# Fixed overhead added to each page's result size, which also caps the number of pages per chunk.
_PAGE_BYTES = 1 << 10
_LEAVES_TYPE = "array<struct<pos:int,path:string,kind:string,text:string>>"
_to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flat_items(payload: Column | str, separator: str = "_") -> Column:
    """Flatten each item to a JSON string keyed by path; non-object items become null."""

    def flatten_page(items: list) -> pa.Array:
        return _to_string_array(
            [
                _to_json(_flatten(item, separator)) if type(item) is dict else None
                for item in items
            ]
        )

    return _map_pages(payload, flatten_page, "array<string>")


def item_leaves(payload: Column | str, separator: str = "_") -> Column:
    """Return an array with one `pos`, `path`, `kind`, `text` struct per leaf value.

    `pos` is the zero-based item index. `kind` is 'null', 'string', 'boolean', 'number' or 'json'.
    """

    def extract_leaves(items: list) -> pa.Array:
        positions, paths, values = [], [], []
        for position, item in enumerate(items):
            leaves = _flatten(item, separator)
            positions += [position] * len(leaves)
            paths += leaves
            values += map(_kind_and_text, leaves.values())
        texts = map(
            _to_string_array,
            [paths, [kind for kind, _ in values], [text for _, text in values]],
        )
        field_arrays = [_to_int32_array(positions), *texts]
        return pa.StructArray.from_arrays(field_arrays, ["pos", "path", "kind", "text"])

    return _map_pages(payload, extract_leaves, _LEAVES_TYPE)


def _map_pages(
    payload: Column | str, map_fn: Callable[[list], pa.Array], data_type: str
) -> Column:
    """Apply `map_fn` to each page's items, buffering one output chunk at a time per task."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for payloads in batches:
            pages, chunk_bytes = [], 0
            for items in map(_items, payloads):
                pages.append(map_fn(items))
                chunk_bytes += pages[-1].get_total_buffer_size() + _PAGE_BYTES
                if chunk_bytes >= _CHUNK_BYTES:
                    yield _lists(pages)
                    pages, chunk_bytes = [], 0
            if pages:
                yield _lists(pages)

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_batches, data_type)(payload)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    A worker holds one batch in memory while reading the next, and Spark defaults to 64 MB each.
    Spark reads the setting at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _lists(pages: list[pa.Array]) -> pa.Array:
    return pa.ListArray.from_arrays(_offsets(pages), pa.concat_arrays(pages))


def _items(payload: pa.Scalar) -> list:
    try:
        # Reject NaN and Infinity: `int` raises ValueError for these constants.
        body = json.loads(payload.as_py() or "", parse_constant=int)
    except (ValueError, RecursionError):
        return []
    items = body.get("items") if type(body) is dict else None
    return items if type(items) is list else []


def _flatten(item: object, separator: str) -> dict[str, object]:
    leaves = {}
    stack = [("", iter(item.items()))] if type(item) is dict else []
    while stack:
        prefix, members = stack[-1]
        for key, value in members:
            path = prefix + key
            child = _as_object(value) if type(value) is list else value
            if type(child) is dict:
                stack.append((path + separator, iter(child.items())))
                break
            leaves[path] = _list_value(value) if type(value) is list else value
        else:
            stack.pop()
    return leaves


def _as_object(elements: list) -> dict | None:
    if set(map(type, elements)) != {dict}:
        return None
    return (
        {str(i): value for i, value in enumerate(elements)}
        if elements[1:]
        else elements[0]
    )


def _list_value(elements: list) -> object:
    all_strings = set(map(type, elements)) == {str}
    return LIST_SEPARATOR.join(elements) if all_strings else next(iter(elements), None)


def _kind_and_text(value: object) -> tuple[str, str | None]:
    value_type = type(value)
    if value_type is str:
        return "string", value
    if value_type is int or value_type is float:
        return "number", repr(value)
    if value_type is bool:
        return "boolean", "true" if value else "false"
    if value is None:
        return "null", None
    return "json", _to_json(value)


def _to_int32_array(numbers: Iterable[int]) -> pa.Array:
    packed = np.fromiter(numbers, np.int32)
    return pa.Array.from_buffers(pa.int32(), len(packed), [None, pa.py_buffer(packed)])


def _offsets(sequences: list) -> pa.Array:
    return _to_int32_array(accumulate(map(len, sequences), initial=0))


def _to_string_array(texts: list[str | None]) -> pa.Array:
    # JSON allows lone surrogates, which UTF-8 cannot encode. Replace them with '?', as Spark does.
    encoded = [text.encode("utf-8", "replace") if text else b"" for text in texts]
    is_not_null = np.frombuffer(bytes([text is not None for text in texts]), bool)
    sink = pa.BufferOutputStream()
    sink.write(b"".join(encoded))
    validity = pa.py_buffer(np.packbits(is_not_null, bitorder="little"))
    _, offsets = _offsets(encoded).buffers()
    return pa.Array.from_buffers(
        pa.string(), len(texts), [validity, offsets, sink.getvalue()]
    )
