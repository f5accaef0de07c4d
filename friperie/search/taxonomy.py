"""Taxonomy lookups for the hierarchy universe > parent_cat > category > sub_category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from friperie.functions.ids import normalize_id
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_first

LEVELS = ("universe", "parent_cat", "category", "sub_category")
LEVEL_IDS = ("universe_id", "parent_cat_id", "category_id", "sub_category_id")
TAXONOMIES = ("full", "macro")

_LEVEL_KEYS = ("universe_id", "parent_cat_id", "category_key", "sub_category_id")


def choose_taxonomy(taxonomies: DataFrame, name: str = "full") -> DataFrame:
    """Filter to the 'full' taxonomy or the coarser 'macro' taxonomy."""
    if name not in TAXONOMIES:
        raise ValueError(
            f"unknown taxonomy {name!r}; choose from {', '.join(TAXONOMIES)}"
        )
    return taxonomies.filter(col("taxonomy") == name)


def label_requests(requests: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add `category_key` and look up each request's `parent_category` and `sub_category_label`.

    Each label comes from the first taxonomy row with a matching id, ignoring the other levels.
    """
    requests = _with_category_key(requests)
    taxonomy = _with_category_key(taxonomy)
    lookups = [
        ("category_key", "category", "parent_category"),
        ("sub_category_id", "sub_category", "sub_category_label"),
    ]
    for join_key, source_column, label_column in lookups:
        labels = taxonomy.groupBy(join_key).agg(
            min_by(source_column, "ord").alias(label_column)
        )
        requests = join_lookup(requests, labels, [join_key])
    return requests


def join_first_taxonomy_match(requests: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add `ord` and the four level names from the first taxonomy row matching all level ids."""
    deduplicated = keep_first(
        _with_category_key(taxonomy), _LEVEL_KEYS, ["ord"], ["ord", *LEVELS]
    )
    return join_lookup(
        _with_category_key(requests), deduplicated, _LEVEL_KEYS, nulls_match=True
    )


def join_all_taxonomy_matches(requests: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Inner join requests to the taxonomy on all level ids, adding each match's `ord` and names."""
    lookup = _with_category_key(taxonomy).select(*_LEVEL_KEYS, "ord", *LEVELS)
    return join_lookup(
        _with_category_key(requests), lookup, _LEVEL_KEYS, "inner", nulls_match=True
    )


def _with_category_key(df: DataFrame) -> DataFrame:
    return df.withColumn("category_key", normalize_id("category_id"))
