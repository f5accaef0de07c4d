"""Tests that JSON and HTML parsing matches Python's standard library parsers.

All input is synthetic and randomly generated, including the deliberately malformed responses.
"""

import json
import random
from html.parser import HTMLParser

from pyspark.sql.functions import transform

from friperie.functions.markup import inner_text, extract_list_items
from friperie.landing.validation import with_page_verdicts
from friperie.reports import available_queries
from tests.support import evaluate, settings, table, values, write_tables


def make_malformed_text(rng: random.Random) -> str:
    item = {
        "id": 7,
        "title": 'é "x"\n👗',
        "price": {"amount": -1.5e30},
        "tags": [True, None, []],
    }
    body = {"items": [item] * rng.randrange(3), "pagination": {"page": 10}}
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", "", *"{}[]\",:\\0.-e'/ \n\t\x00", "NaN", "/**/"])
        text = text[:pos] + inserted + text[pos + rng.choice([0, 1, 1, 500]) :]
    return text


def judge(text: str) -> tuple[str, int | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        body = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "corrupt" if text else "missing", None
    match body:
        case {"items": list(items)}:
            return "ok" if items else "empty", len(items)
    return "no_items", None


def test_verdicts_match_json_parser_on_malformed_responses(spark):
    rng = random.Random(5)
    texts = [make_malformed_text(rng) for _ in range(5_000)]
    verdicts_df = with_page_verdicts(
        table(spark, "catalog_pages", [{"payload": text} for text in texts])
    )
    actual = {
        row[0]: row[1:]
        for row in values(verdicts_df, "payload", "verdict", "item_count")
    }
    assert {
        text: verdict for text, verdict in actual.items() if verdict != judge(text)
    } == {}
    assert {verdict for verdict, _ in actual.values()} >= {
        "ok",
        "empty",
        "no_items",
        "corrupt",
    }


def test_duplicate_json_keys_are_parsed_when_session_disallows_them(spark, tmp_path):
    payloads = [
        '{"items":[{"id":1,"title":"a","title":"b","x":{"y":1,"y":2}},{"id":2,"user":"x"}]}'
    ]
    pages = [
        {"payload": text}
        for text in (*payloads, '{"a":1,"a":2}', '{"items":[{"id":9}]}],"x":[1')
    ]
    source_tables = {
        "catalog_pages": [
            page | {"cats_arg": "all", "run_id": i} for i, page in enumerate(pages)
        ]
    }
    source_dir = write_tables(
        tmp_path,
        source_tables
        | {"search_pages": pages, "catalog_taxonomy": [{"category_id": 10}]},
    )

    def run_query(name: str, *columns: str) -> list:
        with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
            return values(available_queries()[name](spark, source_dir), *columns)

    assert run_query("catalog_delta_collection", "id", "title") == [(1, "b"), (2, None)]
    assert run_query("payload_validation", "verdict")[::2] == [
        "corrupt",
        "no_items",
        "ok",
    ]
    assert dict(run_query("search_schema_drift", "field", "item_count")) == dict(
        id=2, title=1, x=1, user=1
    )


class FactTextParser(HTMLParser):
    """Collect the text of every `li` with class 'fact'. Assumes all elements are closed."""

    def __init__(self, page: str):
        super().__init__()
        self.texts, self.open_elements = [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        is_fact_item = (
            tag == "li" and "fact" in (dict(attrs).get("class") or "").split()
        )
        self.open_elements.append((tag, len(self.texts) if is_fact_item else None))
        self.texts += [""] * is_fact_item

    def handle_endtag(self, tag):
        self.open_elements.pop()

    def handle_data(self, data):
        if not any(tag in ("script", "style") for tag, _ in self.open_elements):
            for _, text_index in self.open_elements:
                if text_index is not None:
                    self.texts[text_index] += data


def make_html_fragment(rng: random.Random, depth: int) -> str:
    """Generate well-formed HTML with tag-like text in attributes, comments, scripts and styles."""
    fake_markup = rng.choice(
        ["<li class=fact>x</li>", "</li>", "</ul>", "<ul>", "<script>", "a > b"]
    )
    attribute = rng.choice(
        ["", " hidden", f' title="{fake_markup}"', " title='<!--'", " id=a'b"]
    )
    if not depth or rng.random() < 0.3:
        texts = [
            "É",
            "tat",
            "&Eacute;",
            "&#xE8;",
            "&nbsp;",
            "&amp;lt;",
            " 1 < 2 ",
            "l'été",
            "\n",
        ]
        hidden = [
            f"<!-- {fake_markup} -->",
            f"<script>'{fake_markup}'</script>",
            f"<STYLE a>{fake_markup}</STYLE>",
        ]
        return rng.choice(texts + hidden)
    child_depth = depth - 1
    children = [
        make_html_fragment(rng, child_depth) + make_html_fragment(rng, child_depth)
        for _ in range(rng.randrange(3))
    ]
    if rng.random() < 0.4:
        return f"<b{attribute}>{''.join(children)}</b>"
    classes = [
        "",
        " class=fact",
        " CLASS='a fact'",
        ' class="fact b"',
        ' class="facts"',
    ]
    list_items = (
        f"<li{attribute}{rng.choice(classes)}>{child}</li>" for child in children
    )
    return f"<ul{attribute}>{''.join(list_items)}</ul>"


def test_list_item_text_matches_html_parser_on_random_pages(spark):
    rng = random.Random(5)
    pages = [make_html_fragment(rng, 4) for _ in range(1_500)]
    actual = evaluate(
        spark, transform(extract_list_items("value", "fact"), inner_text), pages
    )
    mismatches = [
        page
        for page, texts in zip(pages, actual)
        if texts != FactTextParser(page).texts
    ]
    assert sorted(mismatches, key=len)[:1] == []
    assert sum(map(len, actual)) > 1_000
