"""Flatten shop products into one row per purchasable article."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from friperie.functions.numbers import to_euros
from friperie.functions.payloads import build_struct_type
from friperie.functions.text import or_empty
from friperie.functions.urls import article_url, product_url
from friperie.operators.latest import keep_latest
from friperie.shops.brands import resolve_brands
from friperie.shops.pages import (
    FETCH_COLUMNS,
    assemble_pages,
    parse_pages,
    with_envelope,
)
from friperie.sources.scratch import materialize

ARTICLE_POSITION = ("page_id", "product_pos", "choice_pos")

# Parse text as a variant to distinguish a missing field (defaults to '') from an explicit
# null (preserved).
_TEXT_TYPE = "variant"
# Text attributes copied from a choice to the article column of the same name.
_ATTRIBUTES = (
    "state",
    "size",
    "type",
    "brand",
    "color",
    "gender",
    "season",
    "category",
    "sub_category",
    "collection",
    "color_image",
    "size_filters",
    "description",
    "information",
)
# Output column -> (source field, data type), for products and their choices.
_PRODUCT_FIELDS = {
    "product_id": ("id", "bigint"),
    "product_title": ("title", _TEXT_TYPE),
    "product_slug": ("slug", _TEXT_TYPE),
    "product_url": ("slug", _TEXT_TYPE),
}
_CHOICE_FIELDS = {
    "article_id": ("id", "bigint"),
    "article_slug": ("slug", _TEXT_TYPE),
    "article_title": ("title", _TEXT_TYPE),
    "article_url": ("@id", "string"),
    "price_eur": ("price", "bigint"),
    **{name: (name, _TEXT_TYPE) for name in _ATTRIBUTES},
    "published_at": ("publishedAt", _TEXT_TYPE),
    "photos_count": ("photos", "array<string>"),
    "first_photo": ("photos", "array<string>"),
}
# Columns derived from their source field rather than copied.
_COMPUTED_COLUMNS = {
    "price_eur": lambda cents: to_euros(coalesce(cents, lit(0))),
    "photos_count": lambda photos: coalesce(array_size(photos), lit(0)),
    "first_photo": lambda photos: get(photos, 0),
}
# Columns expanded to absolute URLs once the shop domain has been joined.
_URL_COLUMNS = {
    "product_url": lambda slug: product_url("domain", slug),
    "article_url": lambda path: or_empty(article_url("domain", path)),
}
# The 27 columns of an article export.
ARTICLE_COLUMNS = (*_PRODUCT_FIELDS, "domain", *_CHOICE_FIELDS)


def extract_articles(
    pages: DataFrame, brands: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Extract articles from the pages each run read, for brands with a shop. Keeps duplicates."""
    products = materialize(parse_products(pages, columns), "articles")
    return list_articles(products, assemble_runs(products, brands), columns)


def parse_products(
    pages: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Explode pages into one row per product choice, keeping each page's `FETCH_COLUMNS`.

    Only the source fields needed for `columns` are parsed. A page or product without choices yields
    one row with a null `choice_pos`. Materialize the result to avoid parsing more than once.
    """
    choices_schema = (
        f"array<{build_struct_type(_field_types(_CHOICE_FIELDS, columns))}>"
    )
    return (
        parse_pages(
            pages,
            build_struct_type(
                _field_types(_PRODUCT_FIELDS, columns) | {"choices": choices_schema}
            ),
        )
        .select(
            *FETCH_COLUMNS,
            posexplode_outer("documents").alias("product_pos", "product"),
        )
        .withColumns(_field_values("product", _PRODUCT_FIELDS, columns))
        .select("*", posexplode_outer("product.choices").alias("choice_pos", "choice"))
        .withColumns(_field_values("choice", _CHOICE_FIELDS, columns))
        .select(
            *FETCH_COLUMNS,
            "product_pos",
            "choice_pos",
            *(name for name in columns if name != "domain"),
        )
    )


def page_fetches(products: DataFrame) -> DataFrame:
    """Reduce the output of `parse_products` to one row per fetched page."""
    is_first = [coalesce(name, lit(0)) == 0 for name in ("product_pos", "choice_pos")]
    return products.filter(is_first[0] & is_first[1]).select(*FETCH_COLUMNS)


def assemble_runs(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Apply `assemble_pages` to the output of `parse_products` and resolve each run's brand."""
    return resolve_brands(assemble_pages(page_fetches(products)), brands)


def list_articles(
    products: DataFrame,
    run_pages: DataFrame,
    columns: Sequence[str] = ARTICLE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the articles on pages flagged `is_read`, for brands with a shop.

    `run_pages` is the output of `assemble_runs`; `keep` lists extra columns to pass through from it.
    """
    valid_pages = run_pages.filter(col("is_read") & col("shop_domain").isNotNull())
    valid_pages = valid_pages.select(
        "page_id", "brand_id", col("shop_domain").alias("domain"), *keep
    )
    urls = {
        name: build_url(name)
        for name, build_url in _URL_COLUMNS.items()
        if name in columns
    }
    return (
        products.filter(col("choice_pos").isNotNull())
        .join(valid_pages, "page_id")
        .withColumns(urls)
        .select(*ARTICLE_POSITION, "run_id", "brand_id", *columns, *keep)
    )


def current_articles(
    pages: DataFrame, brands: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `brand_id` and `columns` from the last ingested row for each article id."""
    articles = extract_articles(pages, brands, ["article_id", *columns])
    articles_with_id = articles.filter(col("article_id").isNotNull())
    return keep_latest(
        articles_with_id, ["article_id"], ARTICLE_POSITION, ["brand_id", *columns]
    )


def extract_product_urls(pages: DataFrame, brands: DataFrame) -> DataFrame:
    """Extract the product URL and article URLs for each product on every valid page."""
    product_schema = "struct<id:bigint,slug:string,choices:array<struct<`@id`:string>>>"
    parsed = with_envelope(pages, product_schema).select(
        "page_id", "brand_name", "documents"
    )
    shop_pages = resolve_brands(parsed, brands).filter(col("shop_domain").isNotNull())
    urls = transform(
        "product.choices", lambda choice: article_url("shop_domain", choice["@id"])
    )
    return shop_pages.select(
        "*", posexplode("documents").alias("product_pos", "product")
    ).select(
        "page_id",
        "product_pos",
        "brand_id",
        col("product.id").alias("product_id"),
        product_url("shop_domain", "product.slug").alias("product_url"),
        coalesce(array_compact(urls), array()).alias("article_urls"),
    )


def _field_types(
    fields: Mapping[str, tuple[str, str]], columns: Sequence[str]
) -> dict[str, str]:
    """Map the fields to parse to their types. Always includes `id`, as a struct cannot be empty."""
    return {"id": "bigint"} | dict(fields[name] for name in columns if name in fields)


def _field_values(
    struct_column: str, fields: Mapping[str, tuple[str, str]], columns: Sequence[str]
) -> dict[str, Column]:
    values = {}
    for name, (field, data_type) in fields.items():
        if name not in columns:
            continue
        value = col(f"{struct_column}.`{field}`")
        if data_type == _TEXT_TYPE:
            value = when(value.isNull(), "").otherwise(value.cast("string"))
        values[name] = (
            _COMPUTED_COLUMNS[name](value) if name in _COMPUTED_COLUMNS else value
        )
    return values
