"""Shop CSV exports. Each export writes to new directories and never overwrites an earlier one."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, lower, nullif

from friperie.shops import prices as pricing
from friperie.shops.articles import assemble_runs, list_articles, parse_products
from friperie.shops.brands import resolve_brands
from friperie.shops.pages import RUN_KEY, run_outcomes
from friperie.sources.csv_files import write_csv
from friperie.sources.scratch import checkpoint, run_concurrently, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """Result of an export: the main DataFrame and the path of each output."""

    rows: DataFrame
    paths: dict[str, str]


def export_articles(
    pages: DataFrame, brands: DataFrame, prefix: str, brand_names: Sequence[str] = ()
) -> Export:
    """Export articles and their price summary for the given brands (default: all).

    Writes `{prefix}_all_products`, `{prefix}_price_summary` and `{prefix}_problem_runs`, which
    lists failed or partial runs and runs whose brand is unknown or has no shop. Raises a ValueError
    if `brand_names` contains an unknown brand.
    """
    if brand_names:
        requested_brands = pages.sparkSession.range(1).select(
            explode(lit(list(brand_names)))
        )
        resolve_brands(requested_brands.toDF("brand_name"), brands, strict=True)
        pages = pages.filter(lower("brand_name").isin(*map(str.lower, brand_names)))
    products = materialize(parse_products(pages), "products")
    run_pages = materialize(assemble_runs(products, brands), "shop-pages")
    articles = materialize(list_articles(products, run_pages), "articles")
    outputs = {
        "all_products": articles,
        "price_summary": pricing.price_summary(articles).orderBy(*pricing.SUMMARY_KEY),
        "problem_runs": _incomplete_runs(run_pages, brands),
    }
    return Export(articles, _write_all(outputs, prefix))


def export_price_summary(articles: DataFrame, prefix: str) -> Export:
    """Write only `{prefix}_price_summary`, ordered by sub-category within each run and brand."""
    sorted_summary = pricing.price_summary(articles).orderBy(*pricing.SUMMARY_KEY)
    return _export_summary(sorted_summary, "price_summary", prefix)


def export_condition_prices(
    articles: DataFrame, prices: DataFrame, prefix: str
) -> Export:
    """Write joined prices to `{prefix}_joined_prices` and means to `{prefix}_price_by_condition`."""
    articles = checkpoint(articles.select("brand_id", "article_id", "type", "state"))
    summary = pricing.condition_prices(articles, prices)
    joined = pricing.convert_prices_to_euros(pricing.join_prices(articles, prices))
    price_details = joined.select("brand_id", *pricing.PRICE_COLUMNS, "type", "state_x")
    sorted_summary = summary.orderBy("brand_id", "type", "condition_rank")
    detail_paths, summary_export = run_concurrently(
        articles.sparkSession,
        partial(_write_all, {"joined_prices": price_details}, prefix),
        partial(_export_summary, sorted_summary, "price_by_condition", prefix),
    )
    return Export(summary_export.rows, detail_paths | summary_export.paths)


def _export_summary(summary: DataFrame, name: str, prefix: str) -> Export:
    summary = checkpoint(summary)
    return Export(summary, _write_all({name: summary}, prefix))


def _incomplete_runs(run_pages: DataFrame, brands: DataFrame) -> DataFrame:
    runs = run_outcomes(run_pages).withColumnRenamed("outcome", "pages_outcome")
    brand_outcome = nullif(col("outcome"), lit("ok"))
    status = coalesce(brand_outcome, "pages_outcome").alias("problem")
    run_statuses = resolve_brands(runs, brands).select(
        *RUN_KEY, status, "pages_read", "product_count"
    )
    return run_statuses.filter(col("problem") != "complete")


def _write_all(outputs: dict[str, DataFrame], prefix: str) -> dict[str, str]:
    paths = {name: f"{prefix}_{name}" for name in outputs}
    spark = next(iter(outputs.values())).sparkSession
    run_concurrently(
        spark, *(partial(write_csv, df, paths[name]) for name, df in outputs.items())
    )
    for name, path in paths.items():
        log.info("%s written to %s", name, path)
    return paths
