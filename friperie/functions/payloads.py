"""Raw JSON response parsing: strict on syntax, tolerant of type mismatches in individual values."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    lower,
    schema_of_variant,
    size,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from friperie.functions.expressions import ColumnOrName, column, let

UNREADABLE_VERDICTS = ("missing", "corrupt", "no_items")

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Sentinel keys of the envelope around a payload. They are random so a payload cannot spoof them.
_BEFORE = secrets.token_hex(8)
_AFTER = secrets.token_hex(8)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, which JSON allows, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_struct_type(types: Mapping[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted field paths to data types."""
    fields: dict[str, dict[str, str]] = {}
    for path, data_type in types.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = data_type
    field_ddls = (
        f"`{name}`:{nested.get('') or build_struct_type(nested)}"
        for name, nested in fields.items()
    )
    return f"struct<{','.join(field_ddls)}>"


def parse_payload(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON text as `data_type`, returning null unless it is exactly one complete JSON value.

    A value of the wrong type becomes null without affecting sibling values or its enclosing array.
    Most payloads are parsed in a single pass that skips undeclared fields; only those it rejects
    fall back to per-value variant parsing. Calls `allow_duplicate_keys` on the active session.
    """
    allow_duplicate_keys(SparkSession.active())
    # Spark's parsers stop after the first value. The envelope forces them to consume the whole text.
    wrapped = concat(
        lit(f'{{"frame":{{"{_BEFORE}":['), text, lit(f'],"{_AFTER}":[]}}}}')
    )
    envelope_ddl = f"frame:map<string,array<{data_type}>>"
    fast_path = from_json(
        wrapped, f"struct<{envelope_ddl},rejected:string>", _STANDARD_JSON
    )
    fallback = let(
        try_variant_get(try_parse_json(wrapped), "$", f"struct<{envelope_ddl}>"),
        _extract_single_value,
    )
    return let(
        fast_path,
        lambda parsed: when(
            parsed["rejected"].isNull(), _extract_single_value(parsed)
        ).otherwise(fallback),
    )


def _extract_single_value(parsed: Column) -> Column:
    envelope = parsed["frame"]
    is_intact = (size(envelope) == 2) & envelope[_AFTER].isNotNull()
    return when(
        is_intact & (array_size(envelope[_BEFORE]) == 1), get(envelope[_BEFORE], 0)
    )


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON value."""
    return parse_payload(text, "variant").isNotNull()


def integer_value(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; strings and decimals become null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_kind(value: ColumnOrName) -> Column:
    """Return a variant's Spark type without parameters, e.g. 'DECIMAL', or 'VOID' for JSON null."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def json_type(kind: ColumnOrName) -> Column:
    """Map a `variant_kind` to its JSON type: null, boolean, number, string, array or object."""
    kind = column(kind)
    type_name = when(kind.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), lower(kind))
    return type_name.when(kind != "VOID", "number").otherwise("null")


def page_verdict(payload: ColumnOrName, item_count: ColumnOrName) -> Column:
    """Return the validation verdict for a response that is expected to list items.

    `item_count` is the length of the parsed `items` array, or null if there is no such array. The
    verdict is 'ok', 'empty', or one of `UNREADABLE_VERDICTS`.
    """
    payload = column(payload)
    item_count = column(item_count)
    return (
        when(item_count > 0, "ok")
        .when(item_count == 0, "empty")
        .when(payload.isNull() | (payload == ""), "missing")
        .when(is_json(payload), "no_items")
        .otherwise("corrupt")
    )
