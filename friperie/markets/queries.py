"""Cross-market jobs that run against a data directory. Any writes go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from friperie.markets import compare, product_models, valuation
from friperie.sources.scratch import create_scratch_folder, write_and_read
from friperie.sources.tables import read_tables

_LISTING_TABLES = ("catalog_listings", "search_snapshots")
_SHOP_TABLES = ("shop_pages", "brands")


def market_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listings of all three markets into one table.

    Every saved row and exported article is mapped to a common schema and tagged with its `market`.
    Columns that a market does not provide are null. The result is written to a scratch folder.
    """
    combined = compare.combine_listings(
        *read_tables(spark, data_dir, *_LISTING_TABLES, *_SHOP_TABLES)
    )
    return write_and_read(
        combined, f"{create_scratch_folder(spark, 'markets')}/listings"
    )


def cross_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median prices across the three markets by brand and condition.

    Catalogue statuses, search detail page conditions and shop states are normalized to the same
    four-level scale. One row per brand and condition, with each market's count of current offers
    and their exact median price in euros.
    """
    tables = read_tables(
        spark, data_dir, *_LISTING_TABLES, "detail_pages", *_SHOP_TABLES
    )
    return compare.medians_by_market(
        compare.offers_with_condition(*tables), ["brand_id", "condition"]
    )


def cross_market_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely cross-postings by matching search and catalogue titles within each brand.

    Titles match if the Jaccard similarity of their word sets is at least 0.75. One row per
    matched search listing, with the exact `similarity`.
    """
    catalog_listings, snapshots = read_tables(spark, data_dir, *_LISTING_TABLES)
    return compare.match_titles(snapshots, catalog_listings)


def product_model_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a product model to each current offer in the three markets.

    A model is a brand's named design of one product type; see `friperie.markets.product_models` for
    how names are learnt. One row per market and listing, also written to a scratch folder.
    """
    offers = product_models.offers_with_titles(
        *read_tables(spark, data_dir, *_LISTING_TABLES, *_SHOP_TABLES)
    )
    path = f"{create_scratch_folder(spark, 'product-models')}/offers"
    return write_and_read(product_models.assign_models(offers), path)


def product_model_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product model catalogue, with each model's median price per market.

    One row per brand, model name and product type. Offers without a recognisable name are grouped
    into an unnamed model per brand and type, so every offer is counted once. The offer-to-model
    mapping is also written to a scratch folder.
    """
    return product_models.build_model_catalogue(product_model_offers(spark, data_dir))


def shop_article_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop article's price with the median of comparable catalogue listings.

    Shows the premium that a brand's own shop charges over private sellers. Comparables match on
    brand, category and condition if at least five such listings exist; otherwise `basis` identifies
    the broader fallback match.
    """
    tables = read_tables(
        spark, data_dir, *_SHOP_TABLES, "catalog_listings", "catalog_taxonomy"
    )
    return valuation.estimate_article_prices(*tables)
