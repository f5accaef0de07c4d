"""Tests for model holdout metrics, test-set leakage, and scoring with reloaded models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, date_add, lit, sequence, when

from friperie.conditions.scale import CONDITIONS
from friperie.models import asking_price, queries, sale_likelihood, text_labels
from friperie.models.holdout import Evaluation, is_held_out
from friperie.sources.tables import read_table, read_tables
from tests.support import run_reference_query, table, values


def overwrite_held_out_values(df, column_name: str, value):
    return df.withColumn(
        column_name, when(is_held_out(), value).otherwise(col(column_name))
    )


def accuracy(label_pairs: list[tuple]) -> float:
    return sum(actual == predicted for actual, predicted in label_pairs) / len(
        label_pairs
    )


def test_price_model(spark, data_dir, output):
    listings = read_table(spark, data_dir, "catalog_listings")
    predictions = asking_price.learn_prices(listings, output)
    labeled_df = predictions.dropna()
    actual, predicted = np.log(
        values(labeled_df.filter("is_test"), "actual_price", "predicted_price")
    ).T
    train_mean = np.log(values(labeled_df.filter("not is_test"), "actual_price")).mean()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.7 * baseline_rmse
    evaluation = Evaluation.load(spark, output)
    assert (evaluation.score, evaluation.baseline) == pytest.approx(
        (rmse, baseline_rmse)
    )

    perturbed_df = overwrite_held_out_values(listings, "price_amount", 1.0)
    retrained_predictions = asking_price.learn_prices(perturbed_df, f"{output}-again")
    expected = pytest.approx(dict(values(predictions, "id", "predicted_price")))
    assert dict(values(retrained_predictions, "id", "predicted_price")) == expected
    assert dict(values(asking_price.score_prices(listings, output))) == expected

    unseen_df = asking_price.with_terms(
        table(spark, "catalog_listings", [{"brand_id": -1}])
    )
    model = asking_price.PriceModel.load(spark, output)
    (price,) = values(model.predict(unseen_df), "predicted_price")
    assert 0 < price < math.inf


def test_sale_model(spark, data_dir, output):
    snapshots = read_table(spark, data_dir, "search_snapshots")
    predictions = sale_likelihood.learn_sales(snapshots, output)
    sold_scores = np.array(
        values(predictions.filter("is_test and later_sold"), "sale_probability")
    )
    unsold_scores = np.array(
        values(predictions.filter("is_test and not later_sold"), "sale_probability")
    )
    auc = (np.sign(sold_scores[:, None] - unsold_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert Evaluation.load(spark, output).score == pytest.approx(auc, abs=0.005)

    later_sales = snapshots.filter(is_held_out()).withColumns(
        {"sold": lit(True), "snapshot_date": date_add("snapshot_date", 1_000)}
    )
    retrained_predictions = sale_likelihood.learn_sales(
        snapshots.unionByName(later_sales), f"{output}-again"
    )
    expected = pytest.approx(dict(values(predictions, "id", "sale_probability")))
    assert dict(values(retrained_predictions, "id", "sale_probability")) == expected
    assert dict(values(sale_likelihood.score_sales(snapshots, output))) == expected

    unseen_df = table(
        spark, "search_snapshots", [{"category": "Inconnue", "likes": -3}]
    )
    model = sale_likelihood.SaleModel.load(output)
    (probability,) = values(model.predict(unseen_df), "sale_probability")
    assert 0 <= probability <= 1


def test_category_model(spark, data_dir, output):
    listings, snapshots = read_tables(
        spark, data_dir, "catalog_listings", "search_snapshots"
    )
    predictions = text_labels.learn_categories(listings, snapshots, output)
    holdout_df = predictions.filter("is_test")
    score = accuracy(values(holdout_df, "known_category_id", "predicted_category_id"))
    assert score >= 0.65
    assert Evaluation.load(spark, output).score == pytest.approx(score)

    perturbed_df = overwrite_held_out_values(listings, "category_id", 1)
    retrained_predictions = text_labels.learn_categories(
        perturbed_df, snapshots, f"{output}-again"
    )
    output_columns = ["market", "id", "predicted_category_id"]
    assert values(retrained_predictions, *output_columns) == values(
        predictions, *output_columns
    )
    search_predictions = values(
        predictions.filter("market = 'search'"), "id", "predicted_category_id"
    )
    assert values(text_labels.score_categories(snapshots, output)) == search_predictions

    titles = spark.createDataFrame(
        [(None,), ("SAC SEAU",), ("sac seau",)], "title string"
    )
    features_df = titles.withColumn("terms", text_labels.title_terms("title"))
    classifier = text_labels.TextClassifier.load(output)
    prediction_by_title = dict(
        values(classifier.predict(features_df), "title", "predicted")
    )
    assert prediction_by_title["SAC SEAU"] == prediction_by_title["sac seau"]
    assert prediction_by_title[None] is not None


def test_condition_model(spark, data_dir, output):
    snapshots, pages = read_tables(spark, data_dir, "search_snapshots", "detail_pages")
    predictions = text_labels.learn_conditions(snapshots, pages, output)
    labeled_df = predictions.dropna(subset=["known_condition"])
    train_label_counts = Counter(
        values(labeled_df.filter("not is_test"), "known_condition")
    )
    label_pairs = values(
        labeled_df.filter("is_test"), "known_condition", "predicted_condition"
    )
    baseline = accuracy(
        [
            (condition, train_label_counts.most_common(1)[0][0])
            for condition, _ in label_pairs
        ]
    )
    assert accuracy(label_pairs) >= baseline + 0.2
    assert Evaluation.load(spark, output).baseline == pytest.approx(baseline)
    assert set(values(predictions, "predicted_condition")) <= set(train_label_counts)
    scored_df = text_labels.score_conditions(snapshots, output)
    assert values(scored_df) == values(predictions, "id", "predicted_condition")


def test_every_listing_in_dirty_data_gets_valid_prediction(spark, rough_dir):
    catalog_ids, search_ids = (
        sorted(
            row["id"]
            for row in run_reference_query(rough_dir, f"current_{market}_listings")
        )
        for market in ("catalog", "search")
    )
    prices = values(
        queries.resale_price_model(spark, rough_dir), "id", "predicted_price"
    )
    assert [
        listing_id for listing_id, price in prices if 0 < price < math.inf
    ] == catalog_ids

    conditions = queries.condition_from_description(spark, rough_dir)
    valid_conditions = conditions.filter(col("predicted_condition").isin(*CONDITIONS))
    assert values(valid_conditions, "id") == search_ids

    categories = queries.category_from_title(spark, rough_dir)
    valid_categories = categories.filter("predicted_category_id in (10, 20, 30, 40)")
    assert values(valid_categories, "id") == sorted(catalog_ids + search_ids)

    probabilities = values(
        queries.sale_likelihood_model(spark, rough_dir), "sale_probability"
    )
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def test_models_train_on_single_minimal_row(spark, output):
    priced_listing = {"id": 1, "price_amount": 20.0, "price_currency": "EUR"}
    listings = table(spark, "catalog_listings", [priced_listing, {"id": 5}])
    snapshots = table(spark, "search_snapshots", [{"id": 1, "sold": False}])
    prices = asking_price.learn_prices(listings, f"{output}/price")
    assert values(prices, "predicted_price") == pytest.approx([20, 20])
    sales = sale_likelihood.learn_sales(snapshots, f"{output}/sale")
    assert values(sales, "sale_probability") == [0]
    categories = text_labels.learn_categories(listings, snapshots, f"{output}/category")
    assert values(categories, "predicted_category_id") == [10, 10, 10]


def test_no_label_is_predicted_without_training_rows(spark, output):
    snapshots = table(spark, "search_snapshots", [{"id": 1}])
    predictions = text_labels.learn_conditions(
        snapshots, table(spark, "detail_pages", []), output
    )
    assert values(predictions) == [(1, False, None, None)]


def test_predictions_fall_back_to_defaults_without_training_rows(spark, output, caplog):
    listings = table(spark, "catalog_listings", [{"id": 1}])
    snapshots = table(spark, "search_snapshots", [{"id": 5, "sold": False}])
    assert values(asking_price.learn_prices(listings, output)) == [
        (1, False, None, 1.0)
    ]
    assert values(sale_likelihood.learn_sales(snapshots, output)) == [
        (5, True, False, 0.5)
    ]
    assert caplog.text.count("no model is saved") == 2


def test_classifier_uses_rare_terms_in_large_vocabulary(spark):
    common_terms = sequence(lit(1), lit(40_000)).cast("array<string>")
    terms = when(col("id") < 8, common_terms).otherwise(array("label"))
    train_df = spark.range(10).withColumn(
        "label", when(col("id") % 2 == 0, "sac").otherwise("robe")
    )
    train_df = train_df.withColumn("terms", terms)
    predictions = text_labels.TextClassifier.train(train_df).predict(
        train_df.filter("id >= 8")
    )
    assert values(predictions, "label", "predicted") == [
        ("robe", "robe"),
        ("sac", "sac"),
    ]
