"""Train each model on a data directory, save it to scratch storage and score every listing."""

from pyspark.sql import DataFrame, SparkSession

from friperie.models.asking_price import learn_prices
from friperie.models.sale_likelihood import learn_sales
from friperie.models.text_labels import learn_categories, learn_conditions
from friperie.sources.scratch import create_scratch_folder
from friperie.sources.tables import read_table, read_tables


def resale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an asking price for every catalogue listing.

    Fits a ridge regression of log price on category, status, size and title, plus a per-brand
    offset. Listings whose id is divisible by five are held out (`is_test`). The model is saved
    with its test RMSE and that of a baseline that always predicts the mean.
    """
    sightings = read_table(spark, data_dir, "catalog_listings")
    return learn_prices(sightings, create_scratch_folder(spark, "price-model"))


def sale_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each search listing is later observed as sold.

    Fits a logistic regression on likes, price, shipping and category from each listing's first
    snapshot only. Listings whose id is divisible by five are held out (`is_test`). The model is
    saved with its test ROC AUC.
    """
    snapshots = read_table(spark, data_dir, "search_snapshots")
    return learn_sales(snapshots, create_scratch_folder(spark, "sale-model"))


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a flat category from the title of each listing in both markets.

    Trains Naive Bayes on catalogue titles so search listings can be reported under the same
    taxonomy. Catalogue ids divisible by five are held out (`is_test`). The model is saved with its
    test accuracy and that of a majority-class baseline.
    """
    sightings, snapshots = read_tables(
        spark, data_dir, "catalog_listings", "search_snapshots"
    )
    return learn_categories(
        sightings, snapshots, create_scratch_folder(spark, "category-model")
    )


def condition_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of every search listing from its description.

    Trains Naive Bayes on listings whose detail page states a condition, to impute it for the rest.
    Ids divisible by five are held out (`is_test`). The model is saved with its test accuracy and
    that of a majority-class baseline.
    """
    snapshots, detail_pages = read_tables(
        spark, data_dir, "search_snapshots", "detail_pages"
    )
    return learn_conditions(
        snapshots, detail_pages, create_scratch_folder(spark, "condition-model")
    )
