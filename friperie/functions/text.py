"""Plain text: words, trimming and ordered keyword rules."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from friperie.functions.expressions import ColumnOrName, let

Rule = tuple[Sequence[str], str]

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if unicodedata.normalize("NFD", letter)[1:]
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def strip_space(text: ColumnOrName) -> Column:
    """Trim white space of every kind, where `trim` removes only blanks."""
    return btrim(text, lit(_WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    """The text, or '' in place of null."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """The lower-cased pieces between spaces, tabs and line breaks; null text has none."""
    return regexp_extract_all(lower(or_empty(text)), lit(r"[^ \t\r\n]+"), 0)


def alphanumeric_tokens(text: ColumnOrName) -> Column:
    """The runs of letters and digits as written, without punctuation or emoji."""
    return regexp_extract_all(or_empty(text), lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"), 0)


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lower-case text and drop its accents, whether composed or decomposed."""
    return translate(regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED)


def classify(
    text: ColumnOrName, rules: Sequence[Rule], default: str | None = None
) -> Column:
    """The label of the first rule with a keyword in the lower-cased text; null text stays null."""

    def first_hit(lowered: Column) -> Column:
        label = when(lowered.isNull(), lit(None).cast("string"))
        for keywords, name in rules:
            for keyword in keywords:
                label = label.when(lowered.contains(keyword), name)
        return label.otherwise(default)

    return let(lower(text), first_hit)
