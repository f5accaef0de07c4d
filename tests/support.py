"""Helpers for building small input tables and comparing results regardless of row order."""

import csv
import json
import math
import re
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from friperie.duckdb_sql import load_sql
from friperie.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 3, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_AUTO_INCREMENT_COLUMNS = ("row_id", "page_id", "ord", "rate_id")
_DEFAULTS = {
    "catalog_pages": dict(
        run_id=1, brand_id=1, category_id=10, page_no=1, fetched_at=NOON
    ),
    "catalog_listings": dict(brand_id=1, category_id=10, collected_at=NOON),
    "feed_state": dict(brand_id=1, category_id=10, updated_at=NOON),
    "search_taxonomy": dict(taxonomy="full"),
    "search_pages": dict(run_id=1, brand_id=1, page_no=0, fetched_at=NOON),
    "search_snapshots": dict(
        brand_id=1, file_kind="dated", snapshot_date=date(2025, 3, 3)
    ),
    "detail_pages": dict(fetched_at=NOON),
    "shop_pages": dict(
        run_id=1, page_no=0, page_limit=2, fetched_at=NOON, http_status=200
    ),
}
_DEFAULTS["shop_history_pages"] = _DEFAULTS["shop_pages"]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, filling in row numbers and required columns."""
    column_types = dict(column.split() for column in SCHEMAS[name].split(","))
    assert {key for row in rows for key in row} <= set(column_types)
    filled_rows = [
        dict.fromkeys(_AUTO_INCREMENT_COLUMNS, i) | _DEFAULTS.get(name, {}) | row
        for i, row in enumerate(rows)
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def make_items_payload(*ids, count: int | None = None, **fields) -> str:
    """Build a JSON response with one item per ID and an optional total result `count`."""
    body = {"items": [{"id": item_id, **fields} for item_id in ids]}
    if count is not None:
        body["facets"] = {"fields": {"brand": [{"count": count}]}}
    return json.dumps(body)


def evaluate(spark, expression, inputs: list, data_type: str = "string") -> list:
    """Evaluate the expression for each input, supplied in a column named `value`."""
    column = pa.array(inputs, _ARROW_TYPES[data_type])
    df = spark.createDataFrame(pa.table({"value": column}), f"value {data_type}")
    return [row[0] for row in df.coalesce(1).select(expression).collect()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several (all by default)."""
    rows = sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the shuffle input columns in the physical plan of `df`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def read_csv_rows(csv_dir: str) -> list[dict]:
    """Read the rows of a CSV directory in file order, without Spark."""
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_sql(name)).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(_to_tuples(t), key=_sort_key) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(element) for element in value]
    if value is None:
        return 0, 0
    return (2, 0) if value != value else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
