"""Streaming job that incrementally updates each shop's current stock from incoming pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower
from pyspark.sql.streaming import StreamingQuery

from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.shops.articles import (
    ARTICLE_POSITION,
    assemble_runs,
    page_fetches,
    list_articles,
    parse_products,
)
from friperie.shops.pages import RUN_KEY
from friperie.shops.stock import complete_runs
from friperie.sources.scratch import staged
from friperie.sources.stored import KeyedTable
from friperie.streaming.job import StreamJob


class ShopStock(StreamJob):
    """Maintain a `stock` table with the articles from each shop's latest complete run.

    A late-arriving page can complete a run and a failed refetch can make it incomplete again, so
    `pages` stores the latest parsed fetch of every page. Each micro-batch recomputes stock only
    for the affected shops.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        super().__init__(spark, output, every)
        self.pages = KeyedTable(
            spark, f"{output}/pages", ["shop", *RUN_KEY, "page_no"], part_by="shop"
        )
        self.stock = KeyedTable(
            spark, f"{output}/stock", ["brand_id"], cluster_by=["brand_id"]
        )

    def start(self, pages: DataFrame, brands: DataFrame) -> StreamingQuery:
        """Start the query on a stream of shop pages."""
        return self._start_batches(
            pages, lambda batch, batch_label: self.apply(batch, brands, batch_label)
        )

    def apply(self, pages: DataFrame, brands: DataFrame, batch_label: str) -> None:
        """Upsert one micro-batch of pages and replace the stock of the affected shops."""
        incoming = parse_products(pages).withColumn("shop", lower("brand_name"))
        with staged(incoming, "articles") as incoming:
            with staged(incoming.select("shop").distinct(), "shops") as shops:
                self.pages.upsert(self._last_fetches(incoming, shops), batch_label)
                products = self.pages.read(only=shops)
                with staged(assemble_runs(products, brands), "shop-pages") as run_pages:
                    self.stock.upsert(
                        _get_current_stock(products, run_pages),
                        batch_label,
                        cleared=run_pages,
                    )

    def _last_fetches(self, incoming: DataFrame, shops: DataFrame) -> DataFrame:
        """Return the incoming pages that are not superseded by a newer stored or incoming fetch."""
        fetches = page_fetches(incoming)
        if self.pages.exists():
            fetches = fetches.union(page_fetches(self.pages.read(only=shops)))
        latest_fetches = fetches.groupBy(*RUN_KEY, "page_no").agg(
            F.max("page_id").alias("page_id")
        )
        return incoming.join(latest_fetches, "page_id", "left_semi")


def _get_current_stock(products: DataFrame, run_pages: DataFrame) -> DataFrame:
    runs = complete_runs(run_pages)
    article_key = ["brand_id", "article_id"]

    def get_run_articles(selected_runs: DataFrame) -> DataFrame:
        matched_pages = join_lookup(
            run_pages, selected_runs.drop("brand_id"), RUN_KEY, "inner"
        )
        articles = list_articles(products, matched_pages, keep=["run"]).dropna(
            subset=["article_id"]
        )
        return articles.withColumn("run_at", col("run.run_at")).drop("run")

    current_articles = keep_latest(
        get_run_articles(keep_latest(runs, ["brand_id"], ["run"])),
        article_key,
        ARTICLE_POSITION,
    )
    first_seen = (
        get_run_articles(runs)
        .groupBy(*article_key)
        .agg(F.min("run_at").alias("first_seen_at"))
    )
    return current_articles.join(first_seen, article_key)
