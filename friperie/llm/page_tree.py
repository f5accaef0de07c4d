"""Parse a web page into a tree of layout containers that hold text blocks.

Paragraphs, headings and list items are blocks within their container, not nodes. An article is
therefore classified as a whole, and keeps any sentences that it shares with other pages.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

# Node roles inferred from markup: unspecified, main content, or boilerplate.
PLAIN, MAIN, ARTICLE, NAMED_FURNITURE, FURNITURE = range(5)

# HTML tags grouped by their effect on text extraction. The empty name covers comments and the like.
NON_NESTING_TAGS = {
    "",
    *"html head body area base col embed hr img input link meta source track wbr".split(),
}
NON_RENDERED_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
BOILERPLATE_TAGS = set(
    "nav aside footer dialog menu button select svg template object audio video canvas".split()
)
CONTAINER_TAGS = set(
    "div section article main header nav aside footer form dialog menu ul ol dl table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    """p h1 h2 h3 h4 h5 h6 li dt dd tr th caption pre blockquote figure figcaption address details
    summary fieldset hgroup center hr""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Keywords in a tag, class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar
    complementary cookie cookies consent notice popup modal dialog form newsletter subscribe share
    sharing social related comment comments replies""".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}

# Containers nested deeper than this are merged into their parent; their text is kept.
_MAX_DEPTH = 128
# Blocks up to this length are compared without their digits, which are often dates and counters.
_SHORT_BLOCK = 120
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that describe a state or a topic, such as 'has-sidebar' and 'tag-cookies'.
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"[0-9]+")
# A numeric character reference beyond the Unicode range, which may be too long for Python to parse.
_LONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

TREE_SCHEMA = """
    nodes array<bigint>, parents array<int>, paths array<array<bigint>>, styles array<bigint>,
    roles array<tinyint>, holders array<int>, texts array<string>, wordings array<bigint>,
    lengths array<int>, link_chars array<int>, headlines array<int>"""


class _Node(NamedTuple):
    """A container. `path` has one key per level, hashed from the host and labels up to that level."""

    path: list[int]
    parent: int
    role: int
    in_article: bool
    children: Counter


class _Element(NamedTuple):
    """An open element, the node that holds its text, and whether that text is hidden."""

    tag: str
    node: int
    muted: bool


class PageTree:
    """The containers and text blocks of a page from `site`.

    Malformed markup is tolerated: elements are closed where a browser would plausibly close them.
    """

    def __init__(self, site: str, markup: str):
        self._nodes = [_Node([_hash(site)], -1, PLAIN, False, Counter())]
        self._blocks = []
        self._open = [_Element("", 0, False)]
        self._open_tags = Counter()
        self._headlines = []
        self._pieces = []
        self._link_chars = 0
        in_link = False
        for text, closing, tag, attributes in _tokenize(markup):
            if text and not self._open[-1].muted:
                self._pieces.append(html.unescape(_LONG_REFERENCE.sub("&#0;", text)))
                self._link_chars += in_link and len(self._pieces[-1].strip())
            if tag in BLOCK_TAGS and not self._open[-1].muted:
                self._end_block()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif closing:
                in_link &= tag not in CONTAINER_TAGS
                self._close(tag)
            elif tag not in NON_NESTING_TAGS:
                self._start(tag, attributes)
        self._end_block()

    def columns(self) -> dict[str, list]:
        """Return the `TREE_SCHEMA` lists: five per node (parents first), five per block (in order).

        `holders` has each block's node index, and `headlines` lists the nodes containing an `h1`.
        """
        node_indices, texts, link_chars = (
            zip(*self._blocks) if self._blocks else ((), (), ())
        )
        normalized_texts = (
            _DIGITS.sub("", text) if len(text) <= _SHORT_BLOCK else text
            for text in texts
        )
        return {
            "nodes": [node.path[-1] for node in self._nodes],
            "parents": [node.parent for node in self._nodes],
            "paths": [node.path for node in self._nodes],
            "styles": [
                _hash(" ".join(node.children.elements())) for node in self._nodes
            ],
            "roles": [node.role for node in self._nodes],
            "holders": node_indices,
            "texts": texts,
            "wordings": list(map(_hash, normalized_texts)),
            "lengths": list(map(len, texts)),
            "link_chars": link_chars,
            "headlines": self._headlines,
        }

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].muted:
            self._close("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        _, node_index, skip_text = self._open[-1]
        parent = self._nodes[node_index]
        label, role = _get_label_and_role(tag, attributes, parent.in_article)
        too_deep = len(parent.path) > _MAX_DEPTH
        skip_text = (
            skip_text
            or (role == FURNITURE and tag not in BLOCK_TAGS)
            or (role > ARTICLE and too_deep)
        )
        if tag not in BLOCK_TAGS and (not skip_text or attributes.endswith("/")):
            return
        if (tag in CONTAINER_TAGS or role != PLAIN) and not (skip_text or too_deep):
            parent.children[label] += 1
            path = [
                *parent.path,
                _hash(f"{parent.path[-1]} {label} {parent.children[label]}"),
            ]
            in_article = parent.in_article or role in (MAIN, ARTICLE)
            self._nodes.append(_Node(path, node_index, role, in_article, Counter()))
            node_index = len(self._nodes) - 1
        if tag == "h1":
            self._headlines.append(node_index)
        self._open.append(_Element(tag, node_index, skip_text))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        count = self._open_tags.get(tag)
        while count and self._open_tags[tag] == count:
            if not self._open[-1].muted:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append((self._open[-1].node, text, self._link_chars))
            self._pieces, self._link_chars = [], 0


def _tokenize(markup: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, '/' if closing, lowercased name, attributes) for each tag."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        closing, tag, attributes = match.groups("")
        text = markup[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in NON_RENDERED_TAGS:
            if not closing and not attributes.endswith("/"):
                end_pattern = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
                pos = end_pattern.search(markup, pos).end()
            closing = tag = ""
        yield text, closing, tag, attributes
    yield markup[pos:], "", "", ""


def _get_label_and_role(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's label and role. The label omits digits, which often vary by page."""
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name
        for attr in ("class", "id", "role")
        for name in attr_map.get(attr, "").split()
    ]
    label = _DIGITS.sub("", ".".join([tag, *names])) if names else tag
    is_hidden = "hidden" in attr_map or (
        "style" in attr_map and _HIDDEN_STYLE.search(attr_map["style"])
    )
    if tag in BOILERPLATE_TAGS or is_hidden:
        return label, FURNITURE
    if tag not in BLOCK_TAGS:
        return label, PLAIN
    structural_names = (
        name for name in names if not _MODIFIER_CLASS_PREFIX.match(name)
    )
    words = {
        tag,
        *(
            word.lower()
            for name in structural_names
            for word in _NAME_WORD.findall(name)
        ),
    }
    is_site_header = (
        "header" in words and not in_article and words.isdisjoint(ARTICLE_WORDS)
    )
    if tag == "main" or attr_map.get("role") == "main":
        return label, MAIN
    if is_site_header or not words.isdisjoint(BOILERPLATE_WORDS):
        return label, NAMED_FURNITURE
    return label, ARTICLE if tag == "article" else PLAIN


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
