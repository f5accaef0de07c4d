"""Track changes in a shop's stock between consecutive runs.

Only complete runs are used, because articles missed by an incomplete run would appear removed. A
brand's runs are ordered by first-page fetch time, then by run id and user-entered brand name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from friperie.functions.numbers import to_cents, to_euros
from friperie.functions.times import hour_number, week_start
from friperie.operators.joins import join_lookup
from friperie.operators.sequences import with_previous
from friperie.operators.versions import compare_versions
from friperie.shops.articles import (
    ARTICLE_POSITION,
    assemble_runs,
    list_articles,
    parse_products,
)
from friperie.shops.pages import RUN_KEY
from friperie.sources.scratch import materialize


def complete_runs(run_pages: DataFrame) -> DataFrame:
    """Return the complete runs for brands with a shop, with a `run` struct as the sort key."""
    run_at = F.max(when(col("page_no") == 0, col("fetched_at"))).alias("run_at")
    valid_pages = run_pages.filter(col("is_read") & (col("outcome") == "ok"))
    runs = valid_pages.groupBy("brand_id", *RUN_KEY).agg(
        run_at, bool_or("is_short").alias("is_complete")
    )
    return runs.filter("is_complete").select(
        "brand_id", *RUN_KEY, struct("run_at", *RUN_KEY).alias("run")
    )


def stock_changes(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Find articles 'added', 'gone' or 'repriced' between a brand's consecutive complete runs.

    Missing or zero prices are treated as null; 'repriced' requires a positive price in both runs.
    """
    articles, run_pairs = _build_stock_history(pages, brands)
    position = struct(*ARTICLE_POSITION)
    compared = compare_versions(
        articles, run_pairs, "run", "article_id", position, ["price_eur"]
    )
    change_type = (
        when(~col("old.listed"), "added")
        .when(~col("new.listed"), "gone")
        .when(col("old.price_eur") != col("new.price_eur"), "repriced")
    )
    return compared.filter(change_type.isNotNull()).select(
        "brand_id",
        "run.run_id",
        "run.run_at",
        "article_id",
        col("previous.run_id").alias("previous_run_id"),
        change_type.alias("change"),
        col("old.price_eur").alias("old_price_eur"),
        col("new.price_eur").alias("new_price_eur"),
    )


def estimated_sales(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Infer sales from articles that were permanently removed from a shop's stock.

    `sold_at` is the time of the run after the article's last appearance. `first_cents` and
    `sale_cents` are its earliest and latest positive prices.
    """
    articles, run_pairs = _build_stock_history(pages, brands)
    cents = max_by(to_cents("price_eur"), struct(*ARTICLE_POSITION)).alias("cents")
    run_with_price = when(col("cents").isNotNull(), col("run"))
    prices_by_run = articles.groupBy("brand_id", "article_id", "run").agg(cents)
    article_summary = prices_by_run.groupBy("brand_id", "article_id").agg(
        F.max("run").alias("previous"),
        min_by("cents", run_with_price).alias("first_cents"),
        max_by("cents", run_with_price).alias("sale_cents"),
    )
    sales = join_lookup(article_summary, run_pairs, ["brand_id", "previous"], "inner")
    return sales.withColumn("sold_at", col("run.run_at")).drop("run", "previous")


def weekly_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate `estimated_sales` by brand and week, using each article's highest offer as cost."""
    costs = prices.groupBy(col("id").alias("article_id")).agg(
        F.max("price_offer").alias("cost")
    )
    price = col("sale_cents").cast("decimal(20,0)")
    sales_by_week = join_lookup(sales, costs, ["article_id"]).groupBy(
        "brand_id", week_start("sold_at").alias("week_start")
    )
    return sales_by_week.agg(
        count("*").alias("sold_count"),
        count(price).alias("priced_count"),
        count_if(price < col("first_cents")).alias("marked_down_count"),
        count(price - col("cost")).alias("costed_count"),
        to_euros(F.sum(price)).alias("revenue_eur"),
        to_euros(F.sum(price - col("cost"))).alias("margin_eur"),
    )


def _build_stock_history(
    pages: DataFrame, brands: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return article prices for each complete `run`, and each such run paired with its `previous`."""
    columns = ["article_id", "price_eur"]
    products = materialize(parse_products(pages, columns), "articles")
    run_pages = materialize(assemble_runs(products, brands), "shop-pages")
    runs = materialize(complete_runs(run_pages), "shop-runs")
    complete_run_pages = join_lookup(run_pages, runs.drop("brand_id"), RUN_KEY, "inner")
    articles = list_articles(products, complete_run_pages, columns, ["run"]).dropna(
        subset=["article_id"]
    )
    articles = articles.withColumn(
        "price_eur", when(col("price_eur") > 0, col("price_eur"))
    )
    run_hour = hour_number("run.run_at")
    return articles, with_previous(
        runs.drop(*RUN_KEY), ["brand_id"], ["run"], run_hour, "run", "previous"
    )
