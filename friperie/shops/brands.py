"""Resolve user-entered brand names to brand ids, shop domains and slugs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from friperie.functions.urls import brand_slug, link_label
from friperie.operators.joins import join_lookup

_MAX_NAMES_IN_ERROR = 20


def resolve_brands(df: DataFrame, brands: DataFrame, strict: bool = False) -> DataFrame:
    """Look up each row's `brand_name` case-insensitively.

    Adds `outcome` ('ok', 'no_shop' or 'unknown'), `brand_id`, `shop_domain`, `brand_slug` and
    `link_label`. In strict mode, an unknown name raises a ValueError listing the available brands.
    """
    lookup = brands.withColumnRenamed("brand_name", "_name")
    joined = join_lookup(df.withColumn("_name", lower("brand_name")), lookup, ["_name"])
    is_unknown = col("brand_id").isNull()
    if strict and (unknown_names := _format_names_for_error(joined.filter(is_unknown))):
        raise ValueError(
            f"unknown brands: {unknown_names}; available: {_format_names_for_error(brands)}"
        )
    outcome = when(is_unknown, "unknown").when(col("shop_domain").isNull(), "no_shop")
    slug = brand_slug("catalog_link")
    return joined.select(
        *df.columns,
        outcome.otherwise("ok").alias("outcome"),
        "brand_id",
        "shop_domain",
        slug.alias("brand_slug"),
        link_label(slug).alias("link_label"),
    )


def _format_names_for_error(df: DataFrame) -> str:
    rows = (
        df.select("brand_name")
        .distinct()
        .orderBy("brand_name")
        .take(_MAX_NAMES_IN_ERROR + 1)
    )
    names = [repr(row.brand_name) for row in rows[:_MAX_NAMES_IN_ERROR]]
    return ", ".join(names + ["..."] * (len(rows) > _MAX_NAMES_IN_ERROR))
