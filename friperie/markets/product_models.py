"""Resolve offers from all three markets to a single catalogue of product models.

A model is a brand's named design of one product type, such as its 'Aurore' dress. Only the search
market has a model name field, and it is not always populated, so names are learnt from the data
and then matched against titles:

1. A phrase is a model name if search listings of the same brand state it, or if it is a proper
   name: a word that is nearly always capitalized in titles and is usually not the first word.
2. Product types are the first words of the categories that sellers and shops assign to offers.
3. An offer uses its stated name, falling back to the best match in its title. It uses the first
   product type in its title, falling back to its category. Offers without a name are grouped into
   an unnamed model per brand and type, so the catalogue covers every offer.

Matching uses joins on phrase and brand; offers are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    sequence,
    split,
    struct,
    when,
)

from friperie.catalog import listings as catalog
from friperie.functions.numbers import is_valid_price, to_euros
from friperie.functions.text import fold_case_and_accents, alphanumeric_tokens
from friperie.markets.compare import MARKETS, medians_by_market, union_markets
from friperie.operators.joins import join_lookup
from friperie.operators.reshape import union_by_name
from friperie.search import snapshots as search
from friperie.shops.articles import current_articles
from friperie.sources.scratch import checkpoint, materialize

MIN_CAPITALIZED_RATIO = 0.8
MIN_CAPITALIZED_COUNT = 2

_OFFER_KEY = ("market", "listing_id")
_MODEL_KEY = ("brand_id", "model_name", "product_type")
_CAPITALIZED = r"\A\p{Lu}[\p{Ll}\p{M}]{2,}\z"


def offers_with_titles(
    catalog_listings: DataFrame,
    snapshots: DataFrame,
    shop_pages: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Return all current offers with `title`, `price` in euros, `stated_name` and `category`."""
    columns = ["brand_id", "title", "price_amount", "price_currency"]
    catalog_df = catalog.current_listings(catalog_listings, columns).select(
        col("id").alias("listing_id"),
        "brand_id",
        "title",
        when(catalog.has_euro_price(), col("price_amount")).alias("price"),
    )
    columns = ["brand_id", "name", "price_cents", "model_name", "sub_category"]
    search_df = search.current_listings(snapshots, columns).select(
        col("id").alias("listing_id"),
        "brand_id",
        col("name").alias("title"),
        to_euros("price_cents").alias("price"),
        col("model_name").alias("stated_name"),
        col("sub_category").alias("category"),
    )
    columns = ["article_title", "price_eur", "sub_category"]
    shop_df = current_articles(shop_pages, brands, columns).toDF(
        "listing_id", "brand_id", "title", "price", "category"
    )
    offers = union_markets(catalog_df, search_df, shop_df)
    return offers.withColumn("price", when(is_valid_price("price"), col("price")))


def assign_models(offers: DataFrame) -> DataFrame:
    """Assign each offer a `model_id`, `model_name` and `product_type`, folding case and accents.

    `name_source` records where the name came from: 'stated', 'title' or 'none'.
    """
    offers = checkpoint(
        offers.withColumns(
            {
                "tokens": _tokenize("title"),
                "stated_name": nullif(
                    array_join(_tokenize("stated_name"), " "), lit("")
                ),
                "category": get(_tokenize("category"), 0),
            }
        )
    )
    matches = _best_title_matches(
        offers, materialize(_build_lexicon(offers), "lexicon")
    )
    source = when(col("stated_name").isNotNull(), "stated")
    assigned = offers.join(matches, list(_OFFER_KEY), "left").withColumns(
        {
            "model_name": coalesce("stated_name", "title_name"),
            "product_type": coalesce("title_type", "category"),
            "name_source": source.when(
                col("title_name").isNotNull(), "title"
            ).otherwise("none"),
        }
    )
    model_id = array_join(
        array(*(col(key).cast("string") for key in _MODEL_KEY)), "/", ""
    )
    return assigned.select(
        *_OFFER_KEY,
        model_id.alias("model_id"),
        *_MODEL_KEY,
        "name_source",
        "title",
        "price",
    )


def build_model_catalogue(assigned: DataFrame) -> DataFrame:
    """Return one row per model with its offer count and each market's price count and median."""
    models = assigned.groupBy("model_id", *_MODEL_KEY).agg(
        count("*").alias("offer_count")
    )
    with_prices = models.join(
        medians_by_market(assigned, ["model_id"]), "model_id", "left"
    )
    return with_prices.fillna({f"{market}_count": 0 for market in MARKETS})


def _tokenize(text_col: str) -> Column:
    return alphanumeric_tokens(fold_case_and_accents(text_col))


def _build_lexicon(offers: DataFrame) -> DataFrame:
    """Build a `phrase` lookup of types (`is_type`), proper names (`is_proper`) and stated names."""
    product_types = offers.select(
        col("category").alias("phrase"), lit(True).alias("is_type")
    )
    stated_names = offers.select(col("stated_name").alias("phrase"))
    flags = [(count(flag) > 0).alias(flag) for flag in ("is_type", "is_proper")]
    entries = union_by_name(product_types, stated_names, _find_proper_names(offers))
    return entries.dropna(subset=["phrase"]).groupBy("phrase").agg(*flags)


def _find_proper_names(offers: DataFrame) -> DataFrame:
    # Skip uppercase, title-case and lowercase titles: their casing does not identify proper names.
    sentence_case = offers.filter(col("title").rlike(r"(?s)\A\P{L}*+\p{Lu}.*\s\p{Ll}"))
    token_counts = (
        sentence_case.select(
            posexplode(alphanumeric_tokens("title")).alias("place", "written")
        )
        .groupBy("written", (col("place") > 0).alias("is_inner"))
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_non_initial = col("is_inner")
    n_capitalized = count_where(is_non_initial & col("written").rlike(_CAPITALIZED))
    meets_ratio = n_capitalized >= count_where(is_non_initial) * MIN_CAPITALIZED_RATIO
    is_proper = (
        meets_ratio
        & (n_capitalized >= MIN_CAPITALIZED_COUNT)
        & (n_capitalized > count_where(~is_non_initial))
    )
    words = token_counts.groupBy(fold_case_and_accents("written").alias("phrase")).agg(
        is_proper.alias("is_proper")
    )
    return words.filter("is_proper")


def _best_title_matches(offers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Pick each title's first product type and best name (longest, most stated, then earliest)."""
    phrases = _extract_title_phrases(offers)
    name_counts = offers.groupBy("brand_id", col("stated_name").alias("phrase"))
    name_counts = name_counts.agg(count("*").alias("times_stated"))
    candidates = join_lookup(
        join_lookup(phrases, lexicon, ["phrase"], "inner"),
        name_counts,
        ["brand_id", "phrase"],
    )
    is_type = col("is_type")
    is_name = (col("is_proper") | col("times_stated").isNotNull()) & ~is_type
    rank_key = struct("length", "times_stated", -col("place"))
    return candidates.groupBy(*_OFFER_KEY).agg(
        max_by("phrase", when(is_name, rank_key)).alias("title_name"),
        min_by("phrase", when(is_type, col("place"))).alias("title_type"),
    )


def _extract_title_phrases(offers: DataFrame) -> DataFrame:
    """Explode titles into unigrams and n-grams matching the lengths of the brand's stated names."""
    name_length = array_size(split("stated_name", " "))
    lengths = offers.filter(name_length > 1).groupBy("brand_id")
    lengths = materialize(
        lengths.agg(collect_set(name_length).alias("lengths")), "name-lengths"
    )
    position = col("place")
    length = col("length")
    n_tokens = array_size("tokens")
    phrase = array_join(F.slice("tokens", position + 1, length), " ")
    return (
        join_lookup(
            offers.select(*_OFFER_KEY, "brand_id", "tokens"), lengths, ["brand_id"]
        )
        .withColumn("length", explode(array_append(coalesce("lengths", array()), 1)))
        .withColumn(
            "place",
            explode(when(length <= n_tokens, sequence(lit(0), n_tokens - length))),
        )
        .select(*_OFFER_KEY, "brand_id", position, length, phrase.alias("phrase"))
    )
