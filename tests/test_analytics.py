"""Check reports with no SQL equivalent against brute-force results or their error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit

from friperie.analytics import queries, sales, supply
from friperie.markets.queries import cross_market_matches
from tests.support import NOON, run_sql, run_reference_query, table, values


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\r\n]+", (text or "").lower())


def is_priced(row: dict) -> bool:
    return row["price_currency"] == "EUR" and 0 < (row["price_amount"] or 0) < math.inf


def read_catalog_listings(data_dir: str) -> list[dict]:
    return run_sql(data_dir, "FROM catalog_listings").to_pylist()


def test_relisting_groups_match_connected_components(spark, tables):
    ids_by_match_key, groups = defaultdict(set), {}
    for row in run_reference_query(tables, "current_catalog_listings"):
        groups[row["id"]] = {row["id"]}
        title = " ".join(words(row["title"])) or None
        for match_key in [(row["photo_id"],), (row["brand_id"], row["user_id"], title)]:
            if None not in match_key:
                ids_by_match_key[match_key].add(row["id"])
    for linked_ids in ids_by_match_key.values():
        merged = set().union(*(groups[listing_id] for listing_id in linked_ids))
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (listing_id, min(group), len(group)) for listing_id, group in groups.items()
    )
    assert values(queries.relisting_groups(spark, tables)) == expected


def test_cross_market_matches_cover_all_qualifying_listings(spark, tables):
    titles_by_brand = defaultdict(list)
    for row in run_reference_query(tables, "current_catalog_listings"):
        titles_by_brand[row["brand_id"]].append((row["id"], set(words(row["title"]))))
    qualifying_pairs = {
        (row["id"], row["brand_id"], catalog_id, len(name & title) / len(name | title))
        for row in run_reference_query(tables, "current_search_listings")
        if (name := set(words(row["name"])))
        for catalog_id, title in titles_by_brand[row["brand_id"]]
        if len(name & title) >= 0.75 * len(name | title)
    }
    actual = values(cross_market_matches(spark, tables))
    assert set(actual) <= qualifying_pairs
    assert [pair[0] for pair in actual] == sorted(
        {pair[0] for pair in qualifying_pairs}
    )


def test_adjusted_price_levels_match_dense_least_squares(spark, tables):
    log_prices = defaultdict(list)
    for row in filter(is_priced, read_catalog_listings(tables)):
        day = row["collected_at"].date()
        cell = row["brand_id"], row["category_id"], day - timedelta(days=day.weekday())
        log_prices[cell].append(math.log(row["price_amount"]))
    cells = sorted(log_prices)
    actual = values(queries.adjusted_price_levels(spark, tables))
    assert [row[:4] for row in actual] == [
        (*cell, len(log_prices[cell])) for cell in cells
    ]
    if cells:
        levels = {level for cell in cells for level in enumerate(cell)}
        design = np.array(
            [[cell[i] == level for i, level in levels] for cell in cells], float
        )
        sqrt_weights = np.sqrt([len(log_prices[cell]) for cell in cells])
        mean = np.array([np.mean(log_prices[cell]) for cell in cells])
        fitted = (
            design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], mean * sqrt_weights)[0]
        )
        assert [row[4] for row in actual] == pytest.approx(np.exp(mean), rel=1e-9)
        assert [row[5] for row in actual] == pytest.approx(np.exp(fitted), rel=1e-9)


def test_market_size_is_within_three_percent(spark, tables):
    groups = defaultdict(list, {("total", None, None): []})
    for row in read_catalog_listings(tables):
        category = row["category_id"]
        month = row["collected_at"].date().replace(day=1)
        groups["category_month", category, month].append(row)
        groups["category", category, None].append(row)
        groups["month", None, month].append(row)
        groups["total", None, None].append(row)
    actual = values(queries.approx_market_size(spark, tables))
    expected_counts = [(*key, len(rows)) for key, rows in groups.items()]
    assert Counter(row[:4] for row in actual) == Counter(expected_counts)
    for row in actual:
        for estimate, column in zip(row[4:], ["id", "user_id"]):
            distinct_count = len(
                {record[column] for record in groups[row[:3]]} - {None}
            )
            assert estimate == pytest.approx(distinct_count, rel=0.03)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    for row in filter(
        is_priced, run_reference_query(tables, "current_catalog_listings")
    ):
        if row["status"] is not None:
            groups[row["category_id"], row["status"].lower()].append(
                row["price_amount"]
            )
    actual = values(queries.approx_price_quantiles(spark, tables))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for category, status, count, *estimates in actual:
        prices = sorted(groups[category, status])
        tolerance = 0.01 * count + 1
        for quantile, price in zip([0.1, 0.5, 0.9], estimates):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def assert_frequent_words(actual: list[tuple], listings: list[dict]) -> None:
    occurrences = [
        (row["category_id"], word)
        for row in listings
        for word in {*words(row["title"])}
    ]
    counts = Counter(occurrences)
    totals = Counter(category for category, _ in counts.elements())
    frequent = {key for key, count in counts.items() if count * 50 >= totals[key[0]]}
    assert frequent <= {row[:2] for row in actual}
    for category, word, estimate, total in actual:
        assert total == totals[category]
        assert counts[category, word] >= 0.015 * total
        assert abs(estimate - counts[category, word]) <= 0.005 * total


def test_frequent_words(spark, tables):
    actual = values(queries.approx_frequent_title_words(spark, tables))
    assert_frequent_words(
        actual, run_reference_query(tables, "current_catalog_listings")
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    id_col = col("id")
    pattern = "rare%d commun%d moyen%d autre%d seul%d"
    title = format_string(pattern, id_col, id_col % 10, id_col % 14, id_col, id_col)
    columns = {
        "row_id": id_col,
        "collected_at": id_col,
        "category_id": lit(1),
        "title": title,
    }
    listings = spark.range(20_000).withColumns(columns)
    actual = values(supply.frequent_title_words(listings))
    assert_frequent_words(actual, listings.toArrow().to_pylist())


def test_survival_curves_count_listings_at_risk_only_while_observed(spark):
    # Age in days at each observation of a listing; a negative last value marks a sale at that age.
    ages_by_listing = {
        1: [0, -7],
        2: [0, 7],
        3: [0, 7, -14],
        4: [0, 21],
        5: [10, 21],
        6: [-7],
    }
    rows = [
        dict(
            id=key,
            created_at=NOON,
            snapshot_date=NOON.date() + timedelta(abs(age)),
            sold=age < 0,
        )
        for key, ages in ages_by_listing.items()
        for age in ages
    ]
    curve = sales.survival_curves(table(spark, "search_snapshots", rows))
    assert values(curve) == [
        (None, 7, 4, 1, 0.75),
        (None, 14, 3, 1, pytest.approx(0.5)),
    ]
