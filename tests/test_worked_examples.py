"""Test queries on small datasets against hand-calculated expected results.

All rows, logs and malformed payloads are synthetic.
"""

import json
from datetime import date, datetime, timedelta

import pytest

from friperie.plans.catalog import plan_targeted_runs
from friperie.reports import available_queries
from friperie.search.snapshots import SEARCH_HOST
from tests.support import NOON, make_items_payload, table, values, write_tables

QUERIES = available_queries()
SHOP = [
    {
        "brand_id": 1,
        "brand_name": "a",
        "shop_domain": "a.example",
        "catalog_link": "/a/",
    }
]
MONDAY, EPOCH = NOON.date(), datetime(1970, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[dict]) -> list:
        return values(
            QUERIES[name](spark, write_tables(tmp_path / name, tables)), *columns
        )

    return run_query


def days(count: int) -> timedelta:
    return timedelta(days=count)


def make_shop_page(*choices: dict, **columns) -> dict:
    return {"brand_name": "A", "payload": json.dumps([{"choices": choices}]), **columns}


def offer(listing_id: int, price: float, week: int = 0, **columns) -> dict:
    base_row = {"id": listing_id, "collected_at": NOON + days(7 * week)}
    return base_row | {"price_amount": price, "price_currency": "EUR", **columns}


def log(
    status: int, epoch_seconds: int, url: str = "/", answer: dict | None = None
) -> dict:
    headers = f"REQ_HEADERS: {{}}\nRESP_HEADERS: {answer or {}}"
    text = f"\nURL: {url}\nMETHOD: GET\n{headers}\nSTATUS: {status}\n\n"
    return {"file_path": f"logs/api_{status}_{epoch_seconds}.log", "log_text": text}


def test_scan_outcomes(run):
    pages = [
        {"run_id": run_id, "payload": make_items_payload(1, 2)} for run_id in (1, 2, 3)
    ] + [
        {"run_id": 1, "page_no": 2, "payload": make_items_payload()},
        {"run_id": 2, "page_no": 2, "payload": "<html>"},
        {"run_id": 2, "page_no": 3, "payload": make_items_payload(3)},
    ]
    columns = ["run_id", "outcome", "pages_read", "items_read", "items_stranded"]
    assert run("catalog_scan_outcomes", *columns, catalog_pages=pages) == [
        (1, "exhausted", 1, 2, 0),
        (2, "unreadable", 1, 2, 1),
        (3, "not_fetched", 1, 2, 0),
    ]


def test_delta_rows_stop_before_last_seen_id_and_skip_missing_pages(run):
    pages = [
        {"payload": make_items_payload(9, 8)},
        {"page_no": 3, "payload": make_items_payload(7, 6, 5)},
    ]
    pages.append({"run_id": 2, "payload": make_items_payload(4)})
    state = [{"last_seen_item_id": 6}]
    actual = run(
        "catalog_delta_rows", "id", "reached", catalog_pages=pages, feed_state=state
    )
    assert actual == [(4, False), (7, True), (8, True), (9, True)]


def test_targeted_plan_defaults_to_relevance_order(spark):
    schema = "run_id long, brand_id long, cats_arg string, started_at timestamp_ntz"
    runs_df = spark.createDataFrame([(1, 1, "10.0, x", EPOCH + days(1))], schema)
    state_df = table(spark, "feed_state", [{"last_seen_item_id": 6}])
    plan_df = plan_targeted_runs(
        runs_df, table(spark, "catalog_taxonomy", []), state_df, 2, order=""
    )
    query = (
        "page={}&per_page=96&time=86400&search_text=&catalog_ids=10&order=relevance&catalog_from=0"
        "&size_ids=&brand_ids=1&status_ids=&color_ids=&material_ids="
    )
    assert values(plan_df, "query_string", "stop_at_id") == [
        (query.format(n), 6) for n in (1, 2)
    ]


def test_prices_convert_at_latest_valid_exchange_rate(run):
    rate_history = [(-3, 1.25), (-3, 1.5), (0, 0.0), (1, 2.0)]
    rates = [
        {
            "currency": "GBP",
            "rate_date": MONDAY + days(day_offset),
            "eur_per_unit": rate,
        }
        for day_offset, rate in rate_history
    ]
    rows = [offer(week, 10.0, week, price_currency="GBP") for week in (-1, 0, 1)] + [
        offer(2, 10.0)
    ]
    actual = run(
        "listing_prices_eur",
        "id",
        "price_eur",
        catalog_listings=rows,
        exchange_rates=rates,
    )
    assert actual == [(-1, None), (0, 15), (1, 20), (2, 10)]


def test_weekly_trend_and_repricing_index(run):
    rows = [
        offer(1, 8.0),
        offer(2, 16.0),
        offer(1, 2.0, 1),
        offer(2, 16.0, 1),
        offer(3, 6.0, 1),
    ]
    rows += [offer(1, 3.0, 3), offer(1, 9.0, 4)]
    assert run("weekly_price_trend", catalog_listings=rows) == [
        (10, MONDAY, 2, 12, None, 12),
        (10, MONDAY + days(7), 3, 6, 0.5, 9),
        (10, MONDAY + days(21), 1, 3, None, 7),
        (10, MONDAY + days(28), 1, 9, 3, 6),
    ]
    index = [row[2:] for row in run("repricing_index", catalog_listings=rows)]
    assert index == [pytest.approx((2, 1, 0.5, 0.5)), pytest.approx((1, 0, 3, 1.5))]


def test_backlog_lists_unsold_listings_without_detail_page(run):
    listings = [
        {"id": key, "link": f"/{key}", "sold": key == 4} for key in (1, 2, 3, 4)
    ]
    pages = [
        {"url": f"{SEARCH_HOST}/1", "html": ""},
        *[{"url": f"{SEARCH_HOST}/2"}] * 2,
    ]
    actual = run(
        "detail_page_backlog",
        "url",
        "attempts",
        search_snapshots=listings,
        detail_pages=pages,
    )
    assert actual == [(f"{SEARCH_HOST}/2", 1), (f"{SEARCH_HOST}/3", 0)]


def test_split_plan_only_splits_groups_exceeding_max_items(run):
    paths = (
        [("Femme", "Sacs")] * 61 + [("Femme", "Robes")] * 60 + [("Homme", "Sacs")] * 2
    )
    rows = [
        {"id": key, "universe": universe, "parent_cat": category}
        for key, (universe, category) in enumerate(paths)
    ]
    columns = [
        "max_items",
        "depth",
        "universe",
        "parent_cat",
        "listing_count",
        "too_large",
    ]
    assert run("category_split_plan", *columns, search_snapshots=rows) == [
        (60, 1, "Homme", None, 2, False),
        (60, 2, "Femme", "Robes", 60, False),
        (60, 4, "Femme", "Sacs", 61, True),
        (900, 0, None, None, 123, False),
    ]


def test_first_page_retry_requests_brand_facet_for_result_count(run):
    pages = [{"universe_id": 1, "category_id": "203.0", "payload": "<html>"}]
    (body,) = map(
        json.loads,
        run("search_retry_requests", "body", search_pages=pages, brands=SHOP),
    )
    assert body["pagination"] == {"offset": 0, "limit": 60} and body["facets"] == {
        "fields": ["brand"]
    }
    assert {"name", "price", "link", "sold"} <= set(body["fields"])
    assert list(body["filters"].values()) == [["1"], ["/a/"], ["1"], ["203"]]


def test_item_facets_use_latest_record_and_last_known_condition(run):
    earlier = make_items_payload(
        1, condition={"label": "Bon"}, discount={"off": 5}, price={"cents": 1}
    )
    colors = {"all": [{"name": "Noir"}, {"name": "Noir"}, {}]}
    later = make_items_payload(
        1, None, stock=True, discount={}, colors=colors, price={"cents": 9_999}
    )
    pages = [{"payload": later, "fetched_at": NOON + days(1)}, {"payload": earlier}]
    pages.append(
        {
            "payload": make_items_payload(
                2, seller={"badge": "Expert"}, price={"cents": -1}
            )
        }
    )
    columns = ["field", "value", "listing_count", "avg_cents"]
    assert run("search_item_facets", *columns, search_pages=pages) == [
        ("color", "Noir", 1, 9_999),
        ("condition", "Bon", 1, 9_999),
        ("discount", "false", 2, 4_999),
        ("priceRange", "5000", 1, 9_999),
        ("sellerBadge", "Expert", 1, -1),
        ("stock", "true", 1, 9_999),
        ("total", "all", 2, 4_999),
    ]


def test_failed_request_is_recovered_by_next_parseable_response(run):
    url = "/?page=1&catalog_ids=10&brand_ids=1"
    fetches = [
        (5, make_items_payload(1)),
        (20, "<html>"),
        (40, make_items_payload()),
        (50, make_items_payload(1)),
    ]
    pages = [
        {"fetched_at": EPOCH + timedelta(seconds=ts), "payload": payload}
        for ts, payload in fetches
    ]
    logs = [log(503, 10, url), log(200, 11, url), log(403, 60, url), log(500, 12)]
    columns = ["status", "delay_seconds"]
    actual = run(
        "failed_request_recovery", *columns, response_logs=logs, catalog_pages=pages
    )
    assert actual == [(403, None), (503, 30)]


def test_rate_limit_pauses_count_retry_after_violations(run):
    retry_delays = [(0, "60"), (59, "30"), (89, "soon")]
    logs = [log(429, ts, answer={"Retry-After": delay}) for ts, delay in retry_delays]
    assert run("rate_limit_pauses", response_logs=logs) == [
        ("logs", date(1970, 1, 1), 3, 2, 90, 1)
    ]


def test_endpoints_are_cleaned_and_deduplicated_in_order(run):
    bodies = {
        "2": "c:3\nb:2",
        "1": "# a:1\n http://b:2\r\n\nme@a:1\na:1:2\na\na:1\nb:2",
    }
    logs = [
        {"file_path": f"host_list_{suffix}", "log_text": f"z:9\n\n{body}"}
        for suffix, body in bodies.items()
    ]
    actual = run("endpoint_list_cleanse", "list_rank", "endpoint", response_logs=logs)
    assert actual == [(1, "b:2"), (2, "a:1"), (3, "c:3")]


def test_collection_mean_prices_round_half_to_even(run):
    pages = [
        make_shop_page(
            *({"id": key, "collection": "Été"} for key in (1, 2, 3)), {"id": 4}
        )
    ]
    prices = [
        {"id": 1, "price_resale": 102, "price_origin": 900},
        {"id": 2, "price_resale": 103},
        {"id": 4},
    ]
    actual = run(
        "price_by_collection", shop_pages=pages, brands=SHOP, article_prices=prices
    )
    assert actual == [(1, "Été", 1.02, 2, 9.0, 1, None, 0)]


def test_article_valuation_uses_most_specific_comparables(run):
    category_conditions = [
        ("robe", "Bon état"),
        ("robe", "État neuf"),
        ("sac", "Bon état"),
    ]
    choices = [
        dict(id=article_id, price=6_000, sub_category=category, state=condition)
        for article_id, (category, condition) in enumerate(category_conditions)
    ]
    rows = [
        offer(key, 10.0 * key, status="Bon état" if key < 6 else None)
        for key in range(1, 8)
    ]
    actual = run(
        "shop_article_valuation",
        *("article_id", "basis", "comparable_count", "price_ratio"),
        shop_pages=[make_shop_page(*choices)],
        brands=SHOP,
        catalog_listings=rows,
        catalog_taxonomy=[{"category_id": 10, "category_name": "Robe"}],
    )
    assert actual == [
        (0, "brand_category_condition", 5, 2),
        (1, "brand_category", 7, 1.5),
        (2, None, None, None),
    ]


def test_stock_changes_and_sales_estimate(run):
    stock_by_run = {
        9: {1: 5_000, 2: 3_000, 3: 100},
        8: {1: None, 2: 2_000, 4: 0},
        7: {3: 100},
    }
    pages = [
        make_shop_page(
            *(dict(id=key, price=cents) for key, cents in stock.items()), run_id=run_id
        )
        | {"fetched_at": NOON + days(4 * run_index)}
        for run_index, (run_id, stock) in enumerate(stock_by_run.items())
    ]
    incomplete_run_page = make_shop_page(
        {"id": 5}, run_id=10, page_limit=1, fetched_at=NOON + days(30)
    )
    costs = [{"id": 2, "price_offer": cents} for cents in (700, 801)]
    tables = dict(
        shop_history_pages=[*pages, incomplete_run_page],
        brands=SHOP,
        article_prices=costs,
    )
    assert run("shop_stock_changes", "run_id", "article_id", "change", **tables) == [
        *((7, key, "added" if key == 3 else "gone") for key in (1, 2, 3, 4)),
        (8, 2, "repriced"),
        (8, 3, "gone"),
        (8, 4, "added"),
    ]
    assert run("shop_sales_estimate", **tables) == [
        (1, MONDAY + days(7), 3, 2, 1, 1, 70.0, 11.99)
    ]
