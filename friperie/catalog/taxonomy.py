"""Lookups in the flat category taxonomy and parsing of a run's category argument."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    format_string,
    lit,
    lower,
    min_by,
    posexplode,
    raise_error,
    sort_array,
    when,
)

from friperie.functions.expressions import ColumnOrName
from friperie.functions.ids import invalid_id_tokens, parse_id_list
from friperie.functions.text import strip_space
from friperie.operators.joins import join_lookup

ALL = "all"


def categories(taxonomy: DataFrame) -> DataFrame:
    """Deduplicate by category id, keeping the first row's name and `ord` and adding `last_ord`."""
    return (
        taxonomy.filter(col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            min_by("category_name", "ord").alias("category_name"),
            F.min("ord").alias("ord"),
            F.max("ord").alias("last_ord"),
        )
    )


def label_categories(
    df: DataFrame, taxonomy: DataFrame, strict: bool = False
) -> DataFrame:
    """Add `category_name` from the first matching taxonomy row, and a `known` flag for the id.

    In strict mode, the job fails if an id is missing from the taxonomy.
    """
    lookup = categories(taxonomy).select(
        "category_id", "category_name", lit(True).alias("known")
    )
    labelled = join_lookup(df, lookup, ["category_id"]).withColumn(
        "known", col("known").isNotNull()
    )
    if not strict:
        return labelled
    unknown_id_error = raise_error(
        format_string("unknown category id %s", "category_id")
    )
    return labelled.filter(when(col("known"), True).otherwise(unknown_id_error))


def is_all_categories(argument: ColumnOrName) -> Column:
    """Return whether a category argument is 'all', which selects the whole taxonomy."""
    return lower(strip_space(argument)) == ALL


def includes_category(argument: ColumnOrName, category_id: Column) -> Column:
    """Return whether a category argument ('all' or comma-separated ids) includes `category_id`."""
    return is_all_categories(argument) | array_contains(
        parse_id_list(argument), category_id
    )


def expand_arguments(runs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Explode each run's `cats_arg` into one row per requested category, with a 0-based `pos`.

    Lists keep their order, duplicates and unknown ids; 'all' yields every taxonomy id, ascending.
    """
    all_ids = taxonomy.agg(sort_array(collect_set("category_id"))).scalar()
    ids = when(is_all_categories("cats_arg"), all_ids).otherwise(
        parse_id_list("cats_arg")
    )
    parsed = _distinct_category_arguments(runs).withColumn("ids", ids)
    return parsed.select(
        "run_id", "cats_arg", posexplode("ids").alias("pos", "category_id")
    )


def invalid_tokens(runs: DataFrame) -> DataFrame:
    """Return each `token` in a run's `cats_arg` that is skipped because it is not a valid id."""
    id_lists = _distinct_category_arguments(runs).filter(~is_all_categories("cats_arg"))
    return id_lists.withColumn(
        "token", explode(array_distinct(invalid_id_tokens("cats_arg")))
    )


def _distinct_category_arguments(runs: DataFrame) -> DataFrame:
    return (
        runs.filter(col("cats_arg").isNotNull()).select("run_id", "cats_arg").distinct()
    )
