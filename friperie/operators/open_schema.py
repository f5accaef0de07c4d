"""Convert JSON objects with a dynamic schema to long-format or wide-format tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    from_json,
    inline,
    json_object_keys,
    lit,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from friperie.functions.flatten import item_leaves
from friperie.functions.payloads import variant_kind

_COLUMN_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def to_long_format(
    pages: DataFrame, keys: Sequence[str], payload_col: str
) -> DataFrame:
    """Flatten a payload's items into one row per `pos` and `path`, with typed value columns."""
    is_number = col("kind") == "number"
    return pages.select(*keys, inline(item_leaves(payload_col))).select(
        *keys,
        "pos",
        "path",
        col("kind").alias("value_type"),
        when(~is_number, col("text")).alias("text_value"),
        when(is_number, col("text").try_cast("double")).alias("number_value"),
    )


def to_wide_format(
    df: DataFrame, fields: str, typed: bool = True, always: Sequence[str] = ()
) -> DataFrame:
    """Expand a column of flat JSON objects into one column per path, in alphabetical order.

    If `typed`, a column is inferred as bigint, double or boolean when all its values fit that
    type; otherwise it is a string. Name collisions are resolved case-insensitively with a numeric
    suffix. Paths in `always` take naming priority and get a column even if no row contains them.
    `df` is evaluated twice, so pass a materialized DataFrame.
    """
    string_types = df.select(
        explode(json_object_keys(fields)), lit("string")
    ).distinct()
    path_types = _infer_path_types(df, fields) if typed else string_types
    types = dict.fromkeys(always, "string") | dict(sorted(path_types.collect()))
    columns = [name for name in df.columns if name != fields]
    if types:
        used_names = {"", *map(str.lower, columns)}
        aliases = dict(
            sorted((path, _reserve_column_name(path, used_names)) for path in types)
        )
        schema = StructType(
            [StructField(path, _COLUMN_TYPES[types[path]]) for path in aliases]
        )
        columns.append(
            inline(array(from_json(fields, schema))).alias(*aliases.values())
        )
    return df.select(*columns)


def _infer_path_types(df: DataFrame, fields: str) -> DataFrame:
    def all_kinds_in(*kinds: str) -> Column:
        return bool_and(when(col("kind") != "VOID", col("kind").isin(*kinds)))

    data_type = (
        when(all_kinds_in("BIGINT"), "bigint")
        .when(all_kinds_in("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(all_kinds_in("BOOLEAN"), "boolean")
        .otherwise("string")
    )
    return (
        df.select(
            explode(from_json(fields, "map<string,variant>")).alias("path", "value")
        )
        .withColumn("kind", variant_kind("value"))
        .groupBy("path")
        .agg(data_type.alias("data_type"))
    )


def _reserve_column_name(path: str, used_names: set[str]) -> str:
    name, suffix = path, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{path}_{suffix}"
    used_names.add(name.lower())
    return name
