"""Tests for flattening open-schema items into long and wide formats."""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, struct

from friperie.functions import flatten
from friperie.functions.flatten import flat_items, item_leaves
from friperie.operators.open_schema import to_wide_format
from friperie.search import queries
from friperie.search.items import flatten_fields
from tests.support import (
    evaluate,
    make_items_payload,
    settings,
    run_reference_query,
    table,
    values,
    write_tables,
)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def flatten_to_wide(spark, items: list, **options):
    pages = table(spark, "search_pages", [{"payload": json.dumps({"items": items})}])
    return to_wide_format(flatten_fields(pages), "fields", **options)


def wrap_as_single_item_payload():
    return concat(lit('{"items": ['), "value", lit("]}"))


def reference_flatten(item: dict) -> dict:
    """Flatten an item one nesting level at a time, preserving field order."""
    entries = list(item.items())
    while True:
        expanded = []
        for path, value in entries:
            match value:
                case dict():
                    expanded += [
                        (f"{path}_{key}", child) for key, child in value.items()
                    ]
                case [dict() as only_child]:
                    expanded.append((path, only_child))
                case [_, *_] if all(isinstance(element, dict) for element in value):
                    expanded += [
                        (f"{path}_{i}", child) for i, child in enumerate(value)
                    ]
                case _:
                    expanded.append((path, value))
        if expanded == entries:
            return {path: to_stored_value(value) for path, value in entries}
        entries = expanded


def to_stored_value(value) -> tuple:
    if isinstance(value, list):
        is_string_list = value and all(isinstance(element, str) for element in value)
        value = "; ".join(value) if is_string_list else (value or [None])[0]
    match value:
        case None:
            return "null", None, None
        case bool():
            return "boolean", json.dumps(value), None
        case int() | float():
            return "number", None, float(value)
        case str():
            return "string", value, None
    return "json", json.dumps(value, separators=(",", ":"), ensure_ascii=False), None


def test_flattening_rules(spark):
    cases = {
        '{"a": {}, "b": [{}], "c": [], "d": null}': {
            "c": ("null", None),
            "d": ("null", None),
        },
        '{"a": [{"b": true}]}': {"a_b": ("boolean", "true")},
        '{"a": [{"b": 1}, {"b": 2.5}]}': {
            "a_0_b": ("number", "1"),
            "a_1_b": ("number", "2.5"),
        },
        '{"a": ["x", "y"], "b": ["x", null]}': {
            "a": ("string", "x; y"),
            "b": ("string", "x"),
        },
        '{"a": [{"z": 1, "é": "b c"}, null]}': {"a": ("json", '{"z":1,"é":"b c"}')},
        '{"a": [[1, 2], [3]], "R. x": "1"}': {
            "a": ("json", "[1,2]"),
            "R. x": ("string", "1"),
        },
        '{"a_b": 1, "a": {"b": 2}}': {"a_b": ("number", "2")},
        '{"a": {"b": 2}, "a_b": 1}': {"a_b": ("number", "1")},
        '{"a": "half \\ud83d pair"}': {"a": ("string", "half ? pair")},
        '{"a":' * 200 + "1" + "}" * 200: {"_".join("a" * 200): ("number", "1")},
        "[1]": {},
        '"{\\"a\\": 1}"': {},
        '{"a": NaN}': {},
        "no json": {},
        None: {},
    }
    leaves_per_case = evaluate(
        spark, item_leaves(wrap_as_single_item_payload()), list(cases)
    )
    actual = [
        {path: (value_type, text) for _, path, value_type, text in leaves}
        for leaves in leaves_per_case
    ]
    assert actual == list(cases.values())


def test_flat_json_preserves_types_and_unflattened_elements(spark):
    nested = (
        '{"a": {"é": 1, "c": [{"d": 2.5}]}, "e": [[1], 2], "f": [], "g": {}, "h": "1"}'
    )
    flat = '{"a_é":1,"a_c_d":2.5,"e":[1],"f":null,"h":"1"}'
    assert evaluate(
        spark, flat_items(wrap_as_single_item_payload()), [nested, "[1]", None]
    ) == [[flat], [None], []]


def test_long_format_matches_reference_implementation(spark, tables):
    expected = {
        (row["page_id"], row["pos"], path, *leaf)
        for row in run_reference_query(tables, "search_items")
        for path, leaf in reference_flatten(json.loads(row["item"])).items()
    }
    actual = values(queries.search_flatten_long(spark, tables))
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_wide_format_values_match_long_format(spark, data_dir):
    long_df = queries.search_flatten_long(spark, data_dir).where(
        col("value_type") != "null"
    )
    expected = {
        (page_id, pos, path): {"number": number, "boolean": text == "true"}.get(
            value_type, text
        )
        for page_id, pos, path, value_type, text, number in values(long_df)
    }
    actual = {
        (row["page_id"], row["pos"], path): value
        for row in queries.search_flatten_wide(spark, data_dir).toArrow().to_pylist()
        for path, value in list(row.items())[2:]
        if value is not None
    }
    assert actual == expected


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"], indirect=True)
def test_wide_format_includes_every_item_and_path(spark, tables):
    items = run_reference_query(tables, "search_items")
    paths = {
        path for row in items for path in reference_flatten(json.loads(row["item"]))
    }
    wide_df = queries.search_flatten_wide(spark, tables)
    assert wide_df.columns == ["page_id", "pos", *sorted(paths)]
    expected_keys = sorted((row["page_id"], row["pos"]) for row in items)
    assert values(wide_df, "page_id", "pos") == expected_keys


def test_wide_columns_use_narrowest_common_type(spark):
    items = [
        {"id": 2**53 + 1, "n": 1, "b": True, "m": 1, "z": None},
        {"n": 0.5, "m": "x"},
        7,
    ]
    wide_df = flatten_to_wide(spark, items).drop("page_id", "pos")
    expected_types = {
        "b": "boolean",
        "id": "bigint",
        "m": "string",
        "n": "double",
        "z": "string",
    }
    assert dict(wide_df.dtypes) == expected_types
    assert values(wide_df, "id", "m") == [(None, "x"), (2**53 + 1, "1")]


def test_colliding_wide_column_names_are_suffixed(spark):
    wide_df = flatten_to_wide(spark, [{"pos": 5, "Name": "a", "name": "b", "a.b c": 1}])
    expected = {
        "page_id": 0,
        "pos": 0,
        "Name": "a",
        "a.b c": 1,
        "name_2": "b",
        "pos_2": 5,
    }
    assert wide_df.first().asDict() == expected


@pytest.mark.parametrize("typed, cell", [(True, int), (False, str)])
def test_wide_format_handles_many_paths(spark, typed, cell):
    item = {f"path_{i}": 2**60 + i for i in range(1_500)}
    actual = (
        flatten_to_wide(spark, [item], typed=typed)
        .drop("page_id", "pos")
        .first()
        .asDict()
    )
    assert actual == {path: cell(value) for path, value in item.items()}


@pytest.mark.parametrize(
    "query, rows_per_item",
    [
        (queries.search_flatten_long, 2),
        (queries.search_category_export, 1),
        (queries.search_flatten_wide, 1),
        (queries.search_collect_and_enrich, 1),
    ],
)
def test_task_memory_usage_is_bounded(
    spark, tmp_path, monkeypatch, query, rows_per_item
):
    parse_items, baseline = flatten._items, {}

    def parse_with_memory_check(payload):
        allocated_bytes = pa.total_allocated_bytes()
        allocated_blocks = sys.getallocatedblocks()
        allocated_bytes -= baseline.setdefault("size", allocated_bytes)
        allocated_blocks -= baseline.setdefault("objects", allocated_blocks)
        if allocated_bytes > 4 << 20 or allocated_blocks > 10_000:
            raise MemoryError(
                f"the task holds {allocated_bytes} more bytes and {allocated_blocks} more objects"
            )
        return parse_items(payload)

    # The module's functions are serialized with the task, so the patch runs on the worker.
    monkeypatch.setattr(flatten, "_items", parse_with_memory_check)
    payload = make_items_payload(*range(60), count=60, description="x" * 400)
    pages = [
        {"run_id": run_id, "universe_id": 1, "payload": payload}
        for run_id in range(300)
    ]
    brands = [{"brand_id": 1, "brand_name": "Acme", "catalog_link": "/acme/"}]
    input_dir = write_tables(tmp_path, {"search_pages": pages, "brands": brands})
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert query(spark, input_dir).count() == 300 * 60 * rows_per_item


@pytest.mark.parametrize(
    "query", [queries.search_collect_and_enrich, queries.search_flatten_long]
)
def test_new_workers_do_not_import_pandas(spark, tmp_path, monkeypatch, query):
    build_lists = flatten._lists

    def build_lists_with_import_check(pages):
        chunk = build_lists(pages)
        if "pandas" in sys.modules:
            raise MemoryError("the worker has loaded pandas")
        return chunk

    monkeypatch.setattr(flatten, "_lists", build_lists_with_import_check)
    # Force new workers: Spark only reuses a worker for functions with the same environment.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", str(tmp_path))
    payload = make_items_payload(1, 2, count=120)
    pages = [
        {"universe_id": 1, "page_no": page_no, "payload": payload}
        for page_no in range(2)
    ]
    result_df = query(spark, write_tables(tmp_path, {"search_pages": pages}))
    assert values(result_df, "page_id", "pos") == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_empty_and_null_strings_preserve_positions(spark):
    texts = ["", None, "é", "a\0b", None, "👗", ""] * 3
    payload = json.dumps({"items": [{"a": text} for text in texts]})
    [leaves] = evaluate(spark, item_leaves("value"), [payload])
    assert [(leaf.pos, leaf.text) for leaf in leaves] == list(enumerate(texts))


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Restore Spark's default batch size and make Arrow UDFs fail on batches over 3 MB."""
    original_arrow_udf = arrow_udf

    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"the task was sent {batch.nbytes} bytes at once")
        return batch

    def make_size_checked_udf(func, data_type):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return func(map(check_batch_size, batches))

        return original_arrow_udf(wrapper, data_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_checked_udf)
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@pytest.mark.parametrize(
    "query, rows_per_item",
    [(queries.search_flatten_wide, 1), (queries.search_flatten_long, 2)],
)
def test_flatten_queries_limit_arrow_batch_size(
    spark, tmp_path, small_workers, query, rows_per_item
):
    pages = [{"payload": make_items_payload(1, 2, description="x" * 50_000)}] * 100
    input_dir = write_tables(tmp_path, {"search_pages": pages})
    assert query(spark, input_dir).count() == 100 * 2 * rows_per_item


def test_collection_limits_batch_size_for_first_and_later_pages(
    spark, tmp_path, small_workers
):
    payload = make_items_payload(1, 2, count=120, description="x" * 50_000)
    pages = [
        {"run_id": run_id, "universe_id": 1, "page_no": page_no, "payload": payload}
        for run_id in range(50)
        for page_no in range(2)
    ]
    input_dir = write_tables(tmp_path, {"search_pages": pages})
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        item_keys = values(
            queries.search_collect_and_enrich(spark, input_dir), "page_id", "pos"
        )
    assert item_keys == [(page_id, pos) for page_id in range(100) for pos in range(2)]


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "32m"}):
        assert evaluate(
            spark, flat_items(wrap_as_single_item_payload()), ['{"a": 1}']
        ) == [['{"a":1}']]
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_results_align_with_input_pages_across_chunks_and_batches(spark):
    texts = [None if i % 4 == 3 else str(i) * (i % 3 * 600_000) for i in range(10)]
    payloads = [
        None if text is None else json.dumps({"items": [7, {"a": text}]})
        for text in texts
    ]
    expression = struct(
        flat_items("value").alias("flat"), item_leaves("value").alias("leaves")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = evaluate(spark, expression, payloads)
    assert actual == [
        (
            ([], [])
            if text is None
            else ([None, f'{{"a":"{text}"}}'], [(1, "a", "string", text)])
        )
        for text in texts
    ]
