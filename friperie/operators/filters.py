"""Search filters: value lists, free text and hierarchies with wildcard levels."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, getbit, lit, lower, when

from friperie.operators.joins import join_lookup

ValueLists = Mapping[str, Sequence[object]]


def matches_filters(
    values: ValueLists, text: str = "", text_column: str = "title"
) -> Column:
    """Return whether each listed column has an allowed value and `text_column` contains `text`.

    Values match exactly; text matching is case-insensitive. Empty lists and empty text are ignored.
    """
    predicates = [
        col(name).isin(*allowed) for name, allowed in values.items() if allowed
    ]
    if text:
        predicates.append(lower(text_column).contains(text.lower()))
    return reduce(operator.and_, predicates, lit(True))


def apply_filter_table(
    df: DataFrame, filters: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Join each row to the filters it matches, treating null filter levels as wildcards.

    Uses an equi-join to avoid a cross join: each row gets one join key per wildcard pattern used
    by the filters, at most 2 ** len(levels).
    """
    bits = (
        col(name).isNotNull().cast("int") * (1 << i) for i, name in enumerate(levels)
    )
    filters = filters.withColumn("_pattern", sum(bits))
    patterns = filters.agg(collect_set("_pattern")).scalar()
    masked_keys = {
        f"_filter_{name}": when(getbit("_pattern", lit(i)) == 1, col(name))
        for i, name in enumerate(levels)
    }
    exploded = df.withColumn("_pattern", patterns).withColumn(
        "_pattern", explode("_pattern")
    )
    filters = filters.withColumnsRenamed(dict(zip(levels, masked_keys)))
    keys = ["_pattern", *masked_keys]
    return join_lookup(
        exploded.withColumns(masked_keys), filters, keys, "inner", nulls_match=True
    ).drop(*keys)
