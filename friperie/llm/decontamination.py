"""Detect benchmark contamination in a corpus, even when numbers, names or units were changed.

Texts are converted to templates in which numbers, names and units are typed slots. Windows of
template tokens are hash-joined, and each resulting alignment is checked for consistent slot
substitutions. Everything runs in Spark SQL functions.

A window that is mostly slots is weak evidence on its own. When its template matches, it is extended
as far as the document and the item agree, and the whole span is evaluated.

Tokens are numbers and runs of letters, so punctuation, currency signs and whitespace are ignored.
Any capitalised word may be a name, since names are indistinguishable from other words at the start
of a sentence. Items are also indexed with no words and with all words treated as names, to match
copies in lower, upper or title case.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from friperie.functions.expressions import let
from friperie.llm import frames
from friperie.llm.frames import stage_lookup, quote_columns, sifted, spare_name
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import materialize

# English words that count as numbers, and words that count as units when they follow a number.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l ms s min h hr mph kph usd eur".split()
)
UNIT_NAMES = (
    """millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard
    mile milligram gram kilogram ton ounce pound milliliter liter litre cup pint quart gallon second
    minute hour day week month year cent dollar euro yen percent degree""".split()
)
UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(name + "s" for name in UNIT_NAMES)]

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,/][0-9]++)*+"
# Slots have negative codes; a literal word's code is its hash, made non-negative.
_NUMBER, _UNIT, _NAME = -1, -2, -3


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
    min_item_tokens: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    A document matches an item if consistent windows cover at least `min_tokens` of the item's
    tokens, or at least the fraction `min_coverage` of them. The output has the key, `item_id`,
    `matched_tokens`, `coverage` and `changed_slots`, which is 0 for a verbatim copy.

    An alignment is consistent if its slot values map one-to-one, or if most of them are unchanged,
    as in a copy with a typo. A window that is mostly slots can match with different values if it
    can be extended to include half a window of literal words, or to cover the whole item. A span
    with no literal words, such as a table of numbers, only matches verbatim. Items shorter than the
    window must match in full. Items with fewer than `min_item_tokens` tokens are ignored as too
    generic.

    Null texts, empty texts and rows with a null key never match. Rows that share a key are treated
    as one document. Only the named columns are read.
    """
    if not 0 < min_item_tokens <= window:
        raise ValueError("min_item_tokens must lie between 1 and the window")
    items = materialize(_item_templates(benchmark, min_item_tokens), "items")
    width = least(F.size("codes"), lit(window))
    widths = sorted(row[0] for row in items.select(width).distinct().collect()) or [
        window
    ]
    index = _hash_windows(items, widths).filter(col("width") == width)
    index = index.withColumns({"start": col("at"), "item_tokens": F.size("codes")})
    index = stage_lookup(
        index.select("window", "form", "item_tokens", "start", "seed"), "windows"
    )

    texts = docs.select(col(key).alias("doc"), col(text).alias("text"))
    templates = _with_template(texts, _tokenize("text"), lit(True))
    hits = _hash_windows(templates, widths).select("doc", "at", "window")
    if index.count() > frames.MAX_BROADCAST_ROWS:
        hits = sifted(hits, index, col("window"))
    hits = hits.join(index, "window").withColumn("shift", col("at") - col("start"))
    alignments = hits.groupBy("doc", "form", "item_tokens", "shift").agg(
        collect_set(when(~col("seed"), col("start"))).alias("starts")
    )
    alignments = materialize(alignments, "alignments")

    passages = _with_passages(texts, alignments)
    valid = _filter_consistent_alignments(
        join_lookup(passages, items, ["form"], "inner"), width
    )
    by_form = valid.groupBy("doc", "item_id", "form", "item_tokens").agg(
        _distinct_count("covered").alias("matched_tokens"),
        _distinct_count("changed").alias("changed_slots"),
    )
    coverage = col("matched_tokens") / col("item_tokens")
    matches = by_form.filter(
        (col("matched_tokens") >= min_tokens) | (coverage >= min_coverage)
    )
    best_match = F.max(
        struct("matched_tokens", coverage.alias("coverage"), "changed_slots")
    )
    matches = matches.groupBy("doc", "item_id").agg(best_match.alias("best"))
    return matches.select(col("doc").alias(key), "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add `contaminated`, `n_items` and each document's longest-match columns (null if unmatched).

    Ties go to the highest `item_id`. All rows are kept, including duplicates. Other columns pass
    through, unless an added column of the same name overwrites them.
    """
    cols = ["matched_tokens", "coverage", "changed_slots", "item_id"]
    count = spare_name("count")
    best = spare_name("best")
    stats = matches.groupBy(key).agg(
        F.count("*").alias(count), F.max(struct(*cols)).alias(best)
    )
    flagged = docs.join(stage_lookup(stats, "contaminated"), key, "left")
    new_cols = {
        "contaminated": col(count).isNotNull(),
        "n_items": coalesce(count, lit(0)),
    }
    new_cols |= {name: col(best)[name] for name in cols}
    return flagged.withColumns(new_cols).drop(count, best)


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    matched_keys = stage_lookup(matches.select(key).distinct(), "contaminated")
    return docs.join(matched_keys, key, "left_anti").select(
        *quote_columns(docs.columns)
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _with_template(texts: DataFrame, tokens: Column, detect_names: Column) -> DataFrame:
    """Replace the text with lower-cased `words` and template `codes`, one per token."""

    def is_number(word: Column) -> Column:
        return (word < ":") | word.isin(NUMBER_WORDS)

    def encode_word(word: Column, pos: Column) -> Column:
        token = get("tokens", pos)
        return (
            when(is_number(word), _NUMBER)
            .when(word.isin(UNITS) & is_number(get("words", pos - 1)), _UNIT)
            .when(
                detect_names & (token != word) & token.rlike(r"^\p{Lu}\p{M}*+\p{Ll}"),
                _NAME,
            )
            .otherwise(shiftrightunsigned(xxhash64(word), 1))
        )

    texts = texts.withColumn("tokens", tokens)
    texts = texts.withColumn("words", transform("tokens", lambda token: lower(token)))
    return texts.withColumn("codes", transform("words", encode_word)).drop(
        "text", "tokens"
    )


def _item_templates(benchmark: DataFrame, min_item_tokens: int) -> DataFrame:
    """Build each item's `words` and `codes` in three forms: detected, no or all words as names."""
    items = benchmark.select("item_id", "text").distinct()
    name_mode = col("names")
    items = items.withColumn("names", explode(lit(["own", "none", "all"])))
    items = items.withColumn("form", xxhash64("item_id", "text", name_mode))
    codes = when(name_mode == "all", array_repeat(lit(_NAME), F.size("codes")))
    items = _with_template(items, _tokenize("text"), name_mode == "own")
    items = items.withColumn("codes", coalesce(codes, "codes"))
    return items.filter(F.size("codes") >= min_item_tokens)


def _hash_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per token position (`at`) and `width`, with the hash of that `window`.

    A window that is mostly slots is hashed by its words. If it contains a literal word, a second
    row holds its template hash, as a `seed` for extending the match to a wider span.
    """

    def get_window(name: str, width: int) -> list[Column]:
        return [get(name, col("at") + offset) for offset in range(width)]

    def count_slots(width: int) -> Column:
        return sum((code < 0).cast("int") for code in get_window("codes", width))

    def hash_window(width: int) -> Column:
        template, verbatim = (
            xxhash64(*get_window(name, width)) for name in ("codes", "words")
        )
        return when(col("seed") | (col("slots") * 2 <= width), template).otherwise(
            verbatim
        )

    def select_by_width(build_expr: Callable[[int], Column]) -> Column:
        expr = build_expr(widths[-1])
        for width in widths[:-1]:
            expr = when(col("width") == width, build_expr(width)).otherwise(expr)
        return expr

    # With a plain explode, Spark would compute every template twice, to filter out empty ones first.
    df = templates.select("*", posexplode_outer("codes").alias("at", "code"))
    df = df.withColumn("width", explode(lit(widths)))
    in_bounds = col("at") + col("width") <= F.size("codes")
    df = df.filter(in_bounds).withColumn("slots", select_by_width(count_slots))
    has_seed = (col("slots") * 2 > col("width")) & (col("slots") < col("width"))
    seeds = when(has_seed, lit([False, True])).otherwise(lit([False]))
    return df.withColumn("seed", explode_outer(seeds)).withColumn(
        "window", select_by_width(hash_window)
    )


def _with_passages(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    """Add `passage`, the document words aligned to the item's tokens, and its `template`."""
    candidates = texts.join(
        stage_lookup(alignments.select("doc").distinct(), "suspects"), "doc"
    )
    candidates = candidates.distinct().select("doc", _tokenize("text").alias("text"))
    positions = sequence("shift", col("shift") + col("item_tokens") - 1)
    aligned_tokens = transform(positions, lambda pos: get("text", pos))
    passages = _with_template(
        alignments.join(candidates, "doc"), aligned_tokens, lit(True)
    )
    return passages.withColumnsRenamed({"words": "passage", "codes": "template"})


def _matching_spans(width: Column) -> Column:
    """Return the item positions of each span with matching templates and enough literal words."""
    size = col("item_tokens")

    def is_mismatch(pos: Column) -> Column:
        return coalesce(get("codes", pos) != get("template", pos), lit(True))

    def build_spans(bounds: Column) -> Column:
        def build_span(left: Column, right: Column) -> Column:
            return when(right - left > width, sequence(left + 1, right - 1))

        return array_compact(
            zip_with(bounds, F.slice(bounds, 2, F.size(bounds)), build_span)
        )

    def has_enough_literals(span: Column) -> Column:
        n_literals = F.size(F.filter(span, lambda pos: get("codes", pos) >= 0))
        return (n_literals * 2 >= width) | ((n_literals > 0) & (F.size(span) == size))

    return F.filter(
        let(F.filter(sequence(lit(-1), size), is_mismatch), build_spans),
        has_enough_literals,
    )


def _filter_consistent_alignments(alignments: DataFrame, width: Column) -> DataFrame:
    """Keep consistent alignments and add their `covered` and `changed` item positions."""

    def get_pair(pos: Column) -> Column:
        old = get("words", pos)
        new = get("passage", pos)
        return struct(old.alias("old"), new.alias("new"))

    def is_one_to_one(pairs: Column) -> Column:
        distinct_counts = (
            F.size(array_distinct(pairs[field])) for field in ("old", "new")
        )
        return least(*distinct_counts) == F.size(pairs)

    spans = transform("starts", lambda start: sequence(start, start + width - 1))
    df = alignments.withColumn("spans", array_distinct(flatten(spans)))
    # Also check the windows alone, so a slot conflict in an adjacent span cannot hide a copy.
    extents = array("spans", array_union("spans", flatten(_matching_spans(width))))
    df = df.withColumn("covered", explode_outer(array_distinct(extents)))
    df = df.filter(F.size("covered") > 0)
    df = df.withColumn("slots", F.filter("covered", lambda pos: get("codes", pos) < 0))
    changed = F.filter(
        "slots", lambda pos: get_pair(pos)["old"] != get_pair(pos)["new"]
    )
    df = df.withColumn("changed", changed)
    is_copy = F.size("changed") * 2 < F.size("slots")
    return df.filter(
        is_copy | let(array_distinct(transform("slots", get_pair)), is_one_to_one)
    )


def _distinct_count(positions: str) -> Column:
    return F.size(array_distinct(flatten(collect_set(positions)))).cast("bigint")
