"""Tests for the output of the shop export jobs."""

import json

import pytest

from friperie.shops.articles import ARTICLE_COLUMNS, extract_articles
from friperie.shops.export import export_articles, export_condition_prices
from friperie.sources.tables import read_tables
from tests.support import read_csv_rows, run_reference_query, table, values


@pytest.fixture
def brands(spark):
    rows = [
        {"brand_id": 1, "brand_name": "été", "shop_domain": "ete.example"},
        {"brand_id": 2, "brand_name": "hiver", "shop_domain": "hiver.example"},
    ]
    return table(spark, "brands", rows)


@pytest.fixture
def pages(spark):
    choices = [{"id": 1, "price": 100, "sub_category": "robe"}, {"id": 2, "price": 101}]
    choices += [
        {"id": 3, "price": 101, "sub_category": "robe"},
        {"id": 4, "sub_category": None},
    ]
    rows = [
        {"brand_name": "ÉTÉ", "payload": json.dumps([{"choices": choices}])},
        {"run_id": 2, "brand_name": "hiver", "http_status": 502},
        {"run_id": 3, "brand_name": "automne", "payload": "[]"},
        {
            "run_id": 4,
            "brand_name": "hiver",
            "payload": json.dumps([{"choices": [{"id": 5}]}, {}]),
        },
    ]
    return table(spark, "shop_pages", rows)


def test_export_writes_articles_summary_and_problems(pages, brands, output):
    paths = export_articles(pages, brands, output).paths
    articles = read_csv_rows(paths["all_products"])
    assert len(articles) == 5
    assert tuple(articles[0])[-27:] == ARTICLE_COLUMNS
    summary = read_csv_rows(paths["price_summary"])
    avg_prices = [(row["sub_category"], row["avg_price_eur"]) for row in summary]
    assert avg_prices == [("", "1.01"), ("robe", "1.0"), ("", "0.0")]
    problems = {
        row["run_id"]: row["problem"] for row in read_csv_rows(paths["problem_runs"])
    }
    assert problems == {"2": "failed", "3": "unknown", "4": "partial"}


def test_export_filters_by_brand_and_rejects_unknown_brands(pages, brands, output):
    assert values(
        export_articles(pages, brands, output, ["Hiver"]).rows, "article_id"
    ) == [5]
    with pytest.raises(
        ValueError, match="unknown brands: 'automne'; available: 'hiver', 'été'"
    ):
        export_articles(pages, brands, output, ["été", "automne"])


def test_export_fails_if_output_exists(pages, brands, output):
    export_articles(pages, brands, output)
    with pytest.raises(Exception, match="already exists"):
        export_articles(pages, brands, output)


def test_condition_prices_are_written_in_order(spark, data_dir, output):
    pages_df, brands_df, prices_df = read_tables(
        spark, data_dir, "shop_pages", "brands", "article_prices"
    )
    paths = export_condition_prices(
        extract_articles(pages_df, brands_df), prices_df, output
    ).paths
    summary = read_csv_rows(paths["price_by_condition"])
    sort_keys = [
        (int(row["brand_id"]), row["type"], row["condition_rank"]) for row in summary
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    assert len(read_csv_rows(paths["joined_prices"])) == len(
        run_reference_query(data_dir, "article_price_join")
    )
