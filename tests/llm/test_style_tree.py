"""Tests that extraction preserves full articles and removes boilerplate. All pages are synthetic."""

import html
import re

import pytest

from friperie.llm.page_tree import PageTree
from friperie.llm.pruning import select_main_blocks
from friperie.llm.queries import page_texts
from friperie.llm.style_tree import extract_main_text, parse_pages, site_style_tree
from tests.llm.support import TextGenerator, records, stored, with_conflicting_columns
from tests.support import values

PAGE_SCHEMA = "page_id long, url string, html string"
SINGLE_PAGE_CASES = {
    "": "",
    "just text < 3 & more": "just text < 3 & more",
    "<p>a\n\t b<br>c&nbsp;&amp;lt; &#233;&eacute;": "a b c &lt; éé",
    "<p><b>un<i>closed<P>last": "unclosed|last",
    "<title>t</title><script>'</p><p>x'</script><STYLE>p{}</STYLE><!-- <p>x --><p>kept": "kept",
    "<nav><p>menu</nav><header>Site</header><div>body</div><aside>x</aside><footer>y": "body",
    "<nav>only a menu</nav><div class='cookie-notice'>and a notice</div>": "",
    "<article><header><h1>T</h1></header><p>a<ul><li>b<li>c</ul>d</article><p>e": "T|a|b|c|d",
    "<article><p>a<div class=ad>buy</div><form>mail</form><p class='shareBox'>x<p>b": "a|b",
    "<main><p>a</p><section id=comments><article>a far longer comment</article></section>": "a",
    "<p>a <span hidden>x<span>y</span>z</span>b <button><div>go</div></button>c<svg/> d": "a b c d",
    "<form><div class=content-sidebar><main>a</main><div class=sidebar>b</div></div></form>": "a",
    "<div class='has-sidebar shadow'><p title='>'>a <a href=/x>link</a> in it": "a link in it",
    "<div><div><a href=a>Home</a> <a href=b>News</a></div><p>Some text.</div>": "Some text.",
    "<article><table><tr><td>a<td>b<tr><td>c</table></article>": "a|b|c",
    f"<div><h1>T</h1><p>{'a' * 800}</div><div><p>{'b' * 200}</div>": f"T|{'a' * 800}|{'b' * 200}",
    "<p>a<div><p>a far longer part</div><div><a href=x>Home</a></div>b": "a|a far longer part|b",
    "<div>" * 5_000 + "deep<nav>menu</nav>": "deep",
    "<p>&#" + "9" * 5_000 + ";<a b='" + "c " * 5_000: "�",
}


@pytest.mark.parametrize("markup", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_single_page_content_from_markup_alone(markup):
    tree = PageTree("site", markup).columns()
    column_names = ["parents", "roles", "holders", "texts", "link_chars", "headlines"]
    uniform_importance = [1.0] * len(tree["nodes"])
    blocks = select_main_blocks(
        **{name: tree[name] for name in column_names},
        importance=uniform_importance,
        threshold=0.5,
    )
    assert "|".join(blocks) == SINGLE_PAGE_CASES[markup]


def test_learns_template_per_host_without_semantic_markup(spark):
    generator = TextGenerator(1)
    about = generator.sentence(90)
    offer = generator.sentence()
    quote = generator.sentence()
    articles = [
        [generator.sentence(4), generator.sentence(30), quote, generator.sentence()]
        for _ in range(13)
    ]
    pages = [
        f"<div class=x1><p>{about}</div><div id=p{i}><h2>{title}</h2><p>{first}<p>{second}"
        f"<div class=q>{offer} Seen {i} times.</div><div class=r>{last}</div></div>"
        for i, (title, first, second, last) in enumerate(articles)
    ]
    urls = [
        f"{prefix}site.example/{i}"
        for i in range(6)
        for prefix in ("http://", "HTTPS://www.")
    ]
    rows = list(zip(range(13), [*urls, "https://other.example/"], pages))
    actual = records(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    assert [row["text"] for row in actual[:12]] == [
        "\n\n".join(blocks) for blocks in articles[:12]
    ]
    assert offer in actual[12]["text"]


def test_importance_is_derived_from_entropy(spark):
    rows = [
        (i, "//a.example", f"<ul>fixed</ul><dl>{word}</dl>")
        for i, word in enumerate("abc")
    ]
    tree = site_style_tree(parse_pages(spark.createDataFrame(rows, PAGE_SCHEMA)))
    assert values(tree, "importance") == pytest.approx(
        [0.2075, 1 - 0.7925 * 5 / 6, 1], abs=1e-4
    )


def test_preserves_articles_in_edge_case_and_duplicate_pages(spark):
    duplicate_html = "<article><p>same<ul><li>list</ul></article>"
    long_text = " ".join(["é👗"] * 200_000)
    rows = [
        (None, None, "<p>a"),
        (1, None, None),
        (2, "no address", ""),
        (3, "", f"<p>{long_text}"),
    ]
    pages = spark.createDataFrame(
        rows + [(4, "http://a.example", duplicate_html)] * 20, PAGE_SCHEMA
    )
    actual = records(
        extract_main_text(with_conflicting_columns(pages, "text", "layout")), "page_id"
    )
    assert [row["text"] for row in actual] == [
        "a",
        "",
        "",
        long_text,
        *["same\n\nlist"] * 20,
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_returns_article_text(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in stored(data_dir, "pages")
    )
    assert values(page_texts(spark, data_dir), "page_id", "text") == expected
