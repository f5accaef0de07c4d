"""Helpers for composing Column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, asc, col, desc, from_json, lit, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sort_order(keys: Sequence[ColumnOrName], descending: bool) -> list[Column]:
    """Build sort expressions with the same direction for all keys; nulls sort as smallest."""
    return [desc(key) if descending else asc(key) for key in keys]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, even if `body` references it multiple times."""
    return transform(array(value), body)[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map from a single literal, avoiding one expression per entry."""
    return from_json(lit(json.dumps(value)), data_type)
