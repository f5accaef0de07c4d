"""Shop jobs that run over a data directory. Any output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from friperie.shops import articles, export, pages, prices, stock
from friperie.shops.brands import resolve_brands
from friperie.sources.scratch import create_scratch_folder, materialize
from friperie.sources.tables import read_table, read_tables


def brand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the brand name that each shop run was started with.

    Matching is case-insensitive. The `outcome` is 'ok', 'no_shop' or 'unknown'; known brands
    include their id, shop domain and the slug forms used in file names and links. `resolve_brands`
    also has a strict mode that raises on an unknown name.
    """
    raw_pages, brands = read_tables(spark, data_dir, "shop_pages", "brands")
    return resolve_brands(raw_pages.select(*pages.RUN_KEY).distinct(), brands)


def shop_envelope_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shape, document count, total and product ids from each response.

    The shop index returns 'results', 'hits', a bare 'list' or a single bare 'object'. Returns one
    row per fetch; an error status or any other payload is marked 'failed'.
    """
    return pages.with_envelope(read_table(spark, data_dir, "shop_pages")).select(
        "page_id",
        "shape",
        array_size("documents").alias("doc_count"),
        "total",
        col("documents.id").alias("product_ids"),
    )


def shop_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shop run as complete, partial or failed.

    A run is read from page 0 and is 'complete' once a page has fewer documents than its limit. If
    an earlier page is missing or invalid, the run is 'partial', or 'failed' if no products were
    read. Returns one row per run and user-entered brand name.
    """
    parsed = pages.parse_pages(read_table(spark, data_dir, "shop_pages"))
    return pages.run_outcomes(
        pages.assemble_pages(materialize(parsed.drop("documents"), "shop-pages"))
    )


def shop_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product URL and article URLs for each product.

    Returns one row per product on each valid page of a brand with a shop, including products with
    no articles. Articles without a path are omitted from the list.
    """
    return articles.extract_product_urls(
        *read_tables(spark, data_dir, "shop_pages", "brands")
    )


def shop_article_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the articles and price summary for every shop.

    A product lists its articles as choices. Returns one row per choice on the pages a run has read,
    with lineage columns followed by the 27 article columns. Missing text defaults to '' and missing
    prices to 0. Articles, the price summary and problem runs are written as CSV.
    """
    raw_pages, brands = read_tables(spark, data_dir, "shop_pages", "brands")
    return export.export_articles(raw_pages, brands, _export_prefix(spark)).rows


def shop_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean article price by sub-category for each export.

    Returns one row per run, brand and sub-category, also written as CSV in that order. The mean is
    rounded half-even to the nearest cent, and `product_count` counts articles.
    """
    shop_articles = _load_articles(spark, data_dir, "sub_category", "price_eur")
    return export.export_price_summary(shop_articles, _export_prefix(spark)).rows


def price_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resale, original and offer prices by brand, article type and condition.

    Shows how prices change with each condition grade. Articles are joined to their price records,
    and every brand and type gets four rows, best condition first, including conditions with no data.
    Means are in euros, rounded to the nearest cent. The joined rows and summary are written as CSV.
    """
    shop_articles = _load_articles(spark, data_dir, "article_id", "type", "state")
    price_records = read_table(spark, data_dir, "article_prices")
    return export.export_condition_prices(
        shop_articles, price_records, _export_prefix(spark)
    ).rows


def article_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join articles to their price records, with prices in euros.

    Unmatched rows are dropped and duplicate keys fan out. `state_x` is the article's lowercased
    condition and `state_y` is the grade in the price list.
    """
    shop_articles = _load_articles(spark, data_dir, "article_id", "type", "state")
    joined = prices.join_prices(
        shop_articles, read_table(spark, data_dir, "article_prices")
    )
    article_columns = ["run_id", "brand_id", "article_id", "type"]
    return prices.convert_prices_to_euros(joined).select(
        *article_columns, "state_x", "state_y", *prices.PRICE_COLUMNS
    )


def price_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported articles with the price list by article id.

    Explains which rows the price reports drop or double-count. The `outcome` is 'matched',
    'no_price', 'no_article', 'conflict' (price records disagree) or 'repeated'.
    """
    price_records = read_table(spark, data_dir, "article_prices")
    return prices.audit_price_join(
        _load_articles(spark, data_dir, "article_id"), price_records
    )


def value_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value retention and shop margin by brand and article type.

    The latest row for each article is joined to its distinct price records. `retention` is resale
    price over original price, and `margin` is the share of the resale price not paid to the previous
    owner; both are ratios of sums.
    """
    raw_pages, brands, price_records = read_tables(
        spark, data_dir, "shop_pages", "brands", "article_prices"
    )
    return prices.retention(
        articles.current_articles(raw_pages, brands, ["type"]), price_records
    )


def price_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resale, original and offer prices by brand and collection.

    Shows which seasons retain their value. Returns one row per brand and named collection,
    aggregated over all article-price matches; means are in euros, rounded to the nearest cent.
    """
    shop_articles = _load_articles(spark, data_dir, "article_id", "collection")
    return prices.collection_prices(
        shop_articles, read_table(spark, data_dir, "article_prices")
    )


def shop_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles added, removed or repriced between a shop's complete runs.

    Shops do not report sales, so a 'gone' article is the closest proxy for a sale. Returns one row
    per brand, run and changed article in the shop history. Runs are ordered by time, incomplete runs
    are skipped, and a missing or zero price does not count as a price change.
    """
    return stock.stock_changes(
        *read_tables(spark, data_dir, "shop_history_pages", "brands")
    )


def shop_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's weekly sales, revenue, markdowns and margin from permanent delistings.

    An article counts as sold at the first complete run after its last appearance, at its last
    positive price. It was marked down if the sale price is below its first price, and its margin is
    the sale price minus the amount paid to the previous owner. Returns one row per brand and week
    with sales.
    """
    history_pages, brands, price_records = read_tables(
        spark, data_dir, "shop_history_pages", "brands", "article_prices"
    )
    return stock.weekly_sales(
        stock.estimated_sales(history_pages, brands), price_records
    )


def _load_articles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return articles.extract_articles(
        *read_tables(spark, data_dir, "shop_pages", "brands"), columns
    )


def _export_prefix(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'shop-export')}/shops"
