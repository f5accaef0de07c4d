"""Tests for resolving offers into product models."""

from pyspark.sql.functions import col, when

from friperie.functions.text import fold_case_and_accents
from friperie.markets.product_models import (
    assign_models,
    build_model_catalogue,
    offers_with_titles,
)
from friperie.markets.queries import product_model_offers, product_model_resolution
from friperie.sources.tables import read_tables
from tests.support import run_reference_query, values

OFFER_SCHEMA = """market string, listing_id long, brand_id long, title string, price double,
           stated_name string, category string"""


def test_spelling_variants_resolve_to_same_model_across_markets(spark):
    offers = [
        ("search", 1, 1, "Robe longue bleue", 100.0, "Belle Étoile", "Robe longue"),
        ("catalog", 2, 1, "JOLIE ROBE belle étoile !", 60.0, None, None),
        ("catalog", 3, 1, "Robe Belle-Etoile soie", 80.0, None, None),
        ("shop", 4, 1, "Pièce Belle Étoile", None, None, "robe courte"),
        ("shop", 5, 1, "Sac Belle Étoile cuir", 300.0, None, "sac seau"),
        ("catalog", 6, 2, "robe belle étoile", 10.0, None, None),
        ("catalog", 7, 2, "Sac Orion noir", 20.0, None, None),
        ("catalog", 8, 2, "Sac Orion en daim", 30.0, None, None),
        ("catalog", 9, 2, None, 5.0, None, None),
        ("catalog", 10, 3, "SAC ORION", 40.0, None, None),
    ]
    assigned_df = assign_models(spark.createDataFrame(offers, OFFER_SCHEMA))
    columns = [
        "model_id",
        "offer_count",
        "catalog_median",
        "search_median",
        "shop_count",
    ]
    assert values(build_model_catalogue(assigned_df), *columns) == [
        ("1/belle etoile/robe", 4, 70.0, 100.0, 0),
        ("1/belle etoile/sac", 1, None, None, 1),
        ("2//", 1, 5.0, None, 0),
        ("2//robe", 1, 10.0, None, 0),
        ("2/orion/sac", 2, 25.0, None, 0),
        ("3/orion/sac", 1, 40.0, None, 0),
    ]


def test_stated_name_of_any_length_is_matched_in_titles(spark):
    offers = [
        ("search", 1, 1, "Sac", None, "Lune de miel à Venise", None),
        ("catalog", 2, 1, "sac lune de miel à venise rose", None, None, None),
        ("catalog", 3, 1, "sac lune de miel", None, None, None),
    ]
    assigned_df = assign_models(spark.createDataFrame(offers, OFFER_SCHEMA))
    assert values(assigned_df, "model_name") == [None, *["lune de miel a venise"] * 2]


def test_common_leading_word_is_not_inferred_as_model_name(spark):
    titles = ["Jolie Pièce bleue", "Belle Pièce noire", "Pièce rare", "Pièce unique"]
    offers = [
        ("catalog", listing_id, 1, title, None, None, None)
        for listing_id, title in enumerate(titles)
    ]
    assert (
        values(assign_models(spark.createDataFrame(offers, OFFER_SCHEMA)), "model_name")
        == [None] * 4
    )


def test_every_offer_is_in_exactly_one_model(spark, tables):
    sources = [
        ("catalog", "current_catalog_listings", "id"),
        ("search", "current_search_listings", "id"),
        ("shop", "current_shop_articles", "article_id"),
    ]
    offers = [
        (market, row[id_column])
        for market, query_name, id_column in sources
        for row in run_reference_query(tables, query_name)
    ]
    assert values(
        product_model_offers(spark, tables), "market", "listing_id"
    ) == sorted(offers)
    offer_counts = dict(
        values(product_model_resolution(spark, tables), "model_id", "offer_count")
    )
    assert sum(offer_counts.values()) == len(offers)


def test_held_out_model_names_are_recovered_from_titles(spark, data_dir):
    table_names = ["catalog_listings", "search_snapshots", "shop_pages", "brands"]
    offers_df = offers_with_titles(*read_tables(spark, data_dir, *table_names))
    is_held_out = col("listing_id") % 3 == 0
    masked_df = offers_df.withColumn(
        "stated_name", when(~is_held_out, col("stated_name"))
    )
    assigned_df = assign_models(masked_df)
    stated_name = fold_case_and_accents("stated_name").alias("truth")
    labels_df = offers_df.filter(is_held_out).select(
        "market", "listing_id", stated_name
    )
    predictions_df = assigned_df.join(labels_df.dropna(), ["market", "listing_id"])
    pairs = values(predictions_df, "model_name", "truth")
    correct_count = sum(prediction == label for prediction, label in pairs)
    assert correct_count >= 0.97 * sum(
        prediction is not None for prediction, _ in pairs
    )
    assert correct_count >= 0.6 * len(pairs) > 0
