"""List entries and their text out of HTML, with built-in expressions only.

A page is read once from its start, piece by piece: text, a comment, a script or a tag. Repetition
over pieces is possessive, so a page of any length needs neither backtracking nor deep recursion.
"""

import re
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    conv,
    decode,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from friperie.functions.expressions import ColumnOrName, column, constant, let

_TEXT = "[^<]++"
# An unfinished tag, comment or script runs to the end of the page, as it does in a browser.
_TAG = r"""</?[a-zA-Z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""
_HIDDEN = r"<(?s:!--.*?(?:-->|\z)|(?i:{}))".format(
    "|".join(rf"{name}[\s/>].*?(?:</{name}\s*+>|\z)" for name in ("script", "style"))
)
_ATTRIBUTE = r"""[^\s/>][^\s/=>]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_LIST_NAME = r"(?i:[ou]l)[\s/>]"
_LIST_OR_ENTRY_TAG = r"</?(?i:li|[ou]l)[\s/>]"

_ENTITIES = {name: chr(point) for name, point in name2codepoint.items()} | {"apos": "'"}
# Browsers accept the oldest entity names without their ';'.
_BARE_NAMES = "|".join(name for name in _ENTITIES if name in html5)
_ENTITY = rf"\A&(#[0-9]++|#[xX]\p{{XDigit}}++|\p{{Alnum}}++(?=;)|{_BARE_NAMES});?"


def extract_list_items(html: ColumnOrName, class_token: str) -> Column:
    """The inner HTML of every `li` element that has the whole class token, in page order.

    Markup inside comments, scripts, styles and attribute values is not an element.
    """
    token = re.escape(class_token)
    quoted = "|".join(rf"{q}(?:[^{q}]*\s)??{token}[\s{q}]" for q in "\"'")
    class_name = r"(?i:class)\s*+="
    entry_start = (
        rf"<[lL][iI](?=[\s/])(?:[\s/]*+(?!{class_name}){_ATTRIBUTE})*+[\s/]*+"
        rf"{class_name}\s*+(?:{quoted}|{token}[\s>])"
    )
    # A section runs from one tag of a list or an entry to the next.
    other = f"(?:{_html_token_pattern(unless=_LIST_OR_ENTRY_TAG)})*+"
    split = regexp_extract_all(html, lit(rf"\G{other}({_TAG}{other})"), 1)

    def entries(sections: Column) -> Column:
        def content(section: Column, at: Column) -> Column:
            following = get(sections, at + 1)
            # The plain searches spare most sections their patterns.
            is_entry = section.contains(class_token) & section.rlike(
                rf"\A{entry_start}"
            )
            has_list = ~following.startswith("</") & (_depth_change(following) > 0)
            whole = array_join(
                F.slice(sections, at + 1, _count_entry_sections(sections, at)), ""
            )
            outer = when(is_entry, when(has_list, whole).otherwise(section))
            return regexp_replace(outer, rf"\A{_TAG}", "")

        return array_compact(transform(sections, content))

    return let(split, entries)


def _html_token_pattern(unless: str) -> str:
    """One piece of a page, but not a tag that begins like `unless`."""
    return f"{_TEXT}|{_HIDDEN}|(?!{unless})(?:{_TAG}|<)"


def _depth_change(section: Column) -> Column:
    opens, closes = (section.rlike(rf"\A<{slash}{_LIST_NAME}") for slash in ("", "/"))
    return when(opens, 1).when(closes, -1).otherwise(0)


def _count_entry_sections(sections: Column, start: Column) -> Column:
    """How many sections an entry has: its own, and those of the lists in it, however deep."""

    def walked(count: Column, depth: Column) -> Column:
        return struct(count.alias("count"), depth.alias("depth"))

    def step(so_far: Column, section: Column) -> Column:
        count = so_far["count"]
        depth = so_far["depth"]
        change = _depth_change(section)
        is_inside = (depth > 0) | ((depth == 0) & (change > 0))
        return when(is_inside, walked(count + 1, depth + change)).otherwise(
            walked(count, ended)
        )

    ended = lit(-1)
    rest = F.slice(sections, start + 2, array_size(sections))
    return aggregate(rest, walked(lit(1), lit(0)), step)["count"]


def may_contain_letter(html: ColumnOrName, letter: str) -> Column:
    """False if a fragment's text cannot hold a letter in either case; cheaper than `inner_text`."""
    return column(html).rlike(f"[{letter.lower()}{letter.upper()}]|&(?!nbsp;)")


def inner_text(html: ColumnOrName) -> Column:
    """A fragment of HTML without its tags, comments and scripts, and with entities decoded."""
    return decode_entities(regexp_replace(html, f"(?=<)(?:{_HIDDEN}|{_TAG})", ""))


def decode_entities(text: ColumnOrName) -> Column:
    """Replace numeric and HTML 4 named entities, once; unknown ones stay as written."""
    # Most texts hold no entity but this one, and need not be taken apart.
    common_done = replace(text, lit("&nbsp;"), lit(_ENTITIES["nbsp"]))
    return let(
        common_done,
        lambda rest: when(rest.contains("&"), _decode(rest)).otherwise(rest),
    )


def _decode(text: Column) -> Column:
    pieces = regexp_extract_all(text, lit("&[^&]*+|[^&]++"), 0)
    decoded = transform(
        pieces,
        lambda piece: when(
            piece.startswith("&"), _decode_leading_entity(piece)
        ).otherwise(piece),
    )
    return array_join(decoded, "")


def _decode_leading_entity(piece: Column) -> Column:
    name = regexp_extract(piece, _ENTITY, 1)
    hexadecimal = conv(regexp_extract(name, r"\A#[xX]0*(\p{XDigit}{1,6})\z", 1), 16, 10)
    decimal = regexp_extract(name, r"\A#([0-9]+)", 1)
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_character = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = coalesce(
        when(is_character, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")),
        try_element_at(constant(_ENTITIES, "map<string,string>"), name),
    )
    return coalesce(concat(character, regexp_replace(piece, _ENTITY, "")), piece)
