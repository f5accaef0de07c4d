"""Edge-case tests for column expressions. The malformed JSON and HTML inputs are synthetic."""

import html
import math
from datetime import datetime, timezone
from fractions import Fraction
from urllib.parse import urlencode

import pytest
from pyspark.sql.functions import col, lit

from friperie.conditions.detail_pages import ENTRY_CLASS, parse_conditions
from friperie.functions import (
    file_names,
    ids,
    markup,
    numbers,
    payloads,
    text,
    times,
    urls,
)
from tests.support import evaluate, table, values


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def test_to_number_accepts_only_decimal_strings(spark):
    accepted = {
        " 12 ": 12,
        "1e3": 1000,
        "+5": 5,
        "5.": 5,
        ".5": 0.5,
        "-Infinity": -math.inf,
    }
    rejected = dict.fromkeys(
        [None, "", ".", "abc", "1,000", "1_000", "1d", "5f", "NaN", "0x10"]
    )
    assert_expression_results(spark, numbers.to_number("value"), accepted | rejected)


def test_integer_division_is_exact_across_bigint_range(spark):
    inputs = [0, 1, 60, 61, -1, -60, -61, 2**63 - 1, -(2**63)]
    assert_expression_results(
        spark, numbers.floor_div("value", 60), {n: n // 60 for n in inputs}, "bigint"
    )
    assert_expression_results(
        spark, numbers.ceil_div("value", 60), {n: -(-n // 60) for n in inputs}, "bigint"
    )


@pytest.mark.parametrize("count", [1, 2, 3, 4])
def test_mean_rounds_half_to_even(spark, count):
    cases = {total: round(Fraction(total, count)) / 100 for total in range(-9, 12)}
    assert_expression_results(
        spark, numbers.mean_euros(col("value"), lit(count)), cases, "bigint"
    )


def test_mean_is_null_when_count_is_zero(spark):
    assert_expression_results(
        spark, numbers.mean_euros(lit(0), col("value")), {0: None}, "bigint"
    )


def test_id_list_preserves_order_and_duplicates(spark):
    raw_ids = "7, 221.7,,x,\t7 ,-.5,1e3,+4.,.," + "9" * 19
    assert_expression_results(
        spark,
        ids.parse_id_list("value"),
        {raw_ids: [7, 221, 7, 0, 4], "": [], None: None},
    )
    assert_expression_results(
        spark, ids.invalid_id_tokens("value"), {raw_ids: ["x", "1e3", ".", "9" * 19]}
    )


def test_classify_uses_first_matching_rule(spark):
    rules = [(["android"], "phone"), (["linux", "bsd"], "desktop")]
    cases = {"Linux; ANDROID": "phone", "FreeBSD": "desktop", "": "other", None: None}
    assert_expression_results(spark, text.classify("value", rules, "other"), cases)


def test_tokenization_and_case_and_accent_folding(spark):
    assert_expression_results(
        spark,
        text.words("value"),
        {" Robe\tÉCRU,\r\nx ": ["robe", "écru,", "x"], None: []},
    )
    assert_expression_results(
        spark,
        text.fold_case_and_accents("value"),
        {"Écru Ça": "ecru ca", "Écru": "ecru", "cœur": "cœur"},
    )


def test_timestamp_conversions_ignore_session_time_zone(spark):
    paris_dst_gap = datetime(2025, 3, 30, 2, 30, 5)
    timestamps = [
        paris_dst_gap,
        datetime(2025, 7, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    epochs = {
        ts: math.floor(ts.replace(tzinfo=timezone.utc).timestamp()) for ts in timestamps
    }
    truncated = {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert_expression_results(spark, times.to_epoch("value"), epochs, "timestamp_ntz")
    assert_expression_results(
        spark, times.from_epoch(times.to_epoch("value")), truncated, "timestamp_ntz"
    )
    assert_expression_results(
        spark, times.from_stamp(times.to_stamp("value")), truncated, "timestamp_ntz"
    )
    assert_expression_results(
        spark, times.from_stamp("value"), {"20251301_000000": None, "2025": None}
    )


def test_query_string_matches_urlencode(spark):
    titles = ["".join(map(chr, range(1, 128))), "é é 👗", "%7E %2A", ""]
    expression = urls.query_string({"page": 1, "text": col("value"), "ids": ""})
    cases = {
        title: urlencode({"page": 1, "text": title, "ids": ""}) for title in titles
    }
    assert_expression_results(spark, expression, cases | {None: "page=1&text=&ids="})


def test_parses_metadata_from_file_names(spark):
    valid_logs = {
        "a/api_429_x_503_60.log": ("api_429_x", 503, datetime(1970, 1, 1, 0, 1))
    }
    invalid_logs = dict.fromkeys(
        ["a/_503_60.log", "x_503_60.log\n", "x_503_60.log/notes.txt"]
    )
    assert_expression_results(
        spark, file_names.parse_log_name("value"), valid_logs | invalid_logs
    )
    paths = {
        "raw/7/10/20250102_030405_p2.json": (7, 10, 2, datetime(2025, 1, 2, 3, 4, 5))
    }
    assert_expression_results(
        spark, file_names.parse_payload_path("value"), paths | {"7/10/notes.json": None}
    )
    assert_expression_results(
        spark,
        file_names.parse_checkpoint_name("value"),
        {"a/7_12.csv": (7, 12), "7.csv": None},
    )


def test_parse_payload_nulls_only_invalid_values(spark):
    items = payloads.parse_payload(
        "value", "array<struct<id:bigint,size:struct<label:string>>>"
    )
    payload = (
        '[{"id": "x", "size": {"label": "M"}}, 5, {"id": 9007199254740993, "size": []}]'
    )
    assert_expression_results(
        spark, items, {payload: [(None, ("M",)), None, (2**53 + 1, None)]}
    )


def test_json_must_be_one_complete_value(spark):
    valid = ["null", ' "a" ', "1", "[]", '{"a": {}}\n']
    invalid = [
        None,
        "",
        " ",
        "1, 2",
        "{} x",
        "{}]}",
        "{}{}",
        "[1,]",
        "{'a': 1}",
        "NaN",
        '{"a": [1',
    ]
    invalid += ['{}],"x":[1', '{}]},"x":{"y":[1', "{}]}} "]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(spark, payloads.is_json("value"), cases)


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "&Eacute;tat&nbsp;: tr&egrave;s &#201;&#xE8;&#X1F457;",
        "&amp;eacute; &amp;nbsp; R&D &unknown; &; & &#;",
        "&eacutetat &#233tat &euro;&apos;",
        "",
    ]
    assert_expression_results(
        spark,
        markup.decode_entities("value"),
        {raw: html.unescape(raw) for raw in texts},
    )


def test_extract_list_items_requires_exact_class_token(spark):
    cases = {
        '<LI CLASS = "a fact\nb" id=x>1</LI><li class=fact>2</li>': ["1", "2"],
        "<li title='a > b' class='fact'>1</li>": ["1"],
        '<li class="facts">1</li><li class="Fact">2</li><link class="fact">': [],
        '<li data-class="fact">1</li><li title=" class=fact ">2</li>': [],
        '<!-- <li class="fact">1</li> --><style><li class="fact">2</li></style>': [],
        '<script>"<!--"</script><li class="fact">1</li><!-- <li class="fact">': ["1"],
        '<ul><li class="fact">1<li class="fact">2</ul>3': ["1", "2"],
        "<li class=fact>1<ul><li class=fact>2</li></ul>3</li>": [
            "1<ul><li class=fact>2</li></ul>3",
            "2",
        ],
        None: None,
    }
    assert_expression_results(spark, markup.extract_list_items("value", "fact"), cases)


def test_parses_condition_at_end_of_large_page(spark):
    entry = f'<li class="{ENTRY_CLASS}">{"<i>x</i>" * 50_000}<b>É</b>tat : jamais porté</li>'
    page = '<li class="tile">État neuf avec étiquette</li>' * 50_000 + entry
    pages = table(spark, "detail_pages", [{"url": "u", "html": page}])
    assert values(parse_conditions(pages), "entry_count", "condition") == [
        (1, "excellent état")
    ]


def test_parses_full_entry_with_deeply_nested_lists(spark):
    nested = "<ul><li>État" * 50 + "</li></ul>" * 50
    page = f'<ul><li class="{ENTRY_CLASS}">{nested} très bon</li><li>jamais porté</li></ul>'
    pages = table(spark, "detail_pages", [{"url": "u", "html": page}])
    assert values(parse_conditions(pages), "condition") == ["très bon état"]
