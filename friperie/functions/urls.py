"""Functions for URLs, brand slugs and query strings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    url_encode,
    when,
)

from friperie.functions.expressions import ColumnOrName, column
from friperie.functions.text import or_empty


def absolute_link(host: str, link: ColumnOrName) -> Column:
    """Prefix a relative link with its host; a null link stays null."""
    return concat(lit(host), link)


def product_url(domain: ColumnOrName, slug: ColumnOrName) -> Column:
    """Build a shop product URL, treating a null slug as empty."""
    return concat(lit("https://"), domain, lit("/products/"), or_empty(slug))


def article_url(domain: ColumnOrName, path: ColumnOrName) -> Column:
    """Build a shop article URL, returning null if the path is null or empty."""
    return when(column(path) != "", concat(lit("https://"), domain, path))


def brand_slug(catalog_link: ColumnOrName) -> Column:
    """Convert '/some-brand/' to 'some-brand', the form used in file names."""
    return replace(catalog_link, lit("/"), lit(""))


def link_label(slug: ColumnOrName) -> Column:
    """Convert 'some-brand' to 'some%20brand', the form used in links."""
    return replace(slug, lit("-"), lit("%20"))


def encode_value(value: Column) -> Column:
    """Percent-encode a query value, using '+' for spaces and treating null as empty."""
    encoded = url_encode(or_empty(value.cast("string")))
    # Java keeps '*' and escapes '~'; RFC 3986 does the opposite.
    return replace(replace(encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))


def query_string(parameters: Mapping[str, Column | str | int]) -> Column:
    """Build an encoded query string in parameter order. Values may be columns or literals."""
    encoded = {name: encode_value(lit(value)) for name, value in parameters.items()}
    return concat_ws(
        "&", *(concat(lit(f"{name}="), value) for name, value in encoded.items())
    )


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first value of a URL query parameter without decoding it, or '' if absent."""
    return regexp_extract(url, rf"[?&]{re.escape(name)}=([^&#]*)", 1)
