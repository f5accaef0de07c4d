"""Parse category IDs from user input and spreadsheet-formatted values such as '221.0'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, split, substring_index, transform, when

from friperie.functions.expressions import ColumnOrName
from friperie.functions.text import strip_space

_DECIMAL_TOKEN = r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)\z"


def normalize_id(text: ColumnOrName) -> Column:
    """Truncate an ID at the first '.', so that '221.0' matches '221'."""
    return substring_index(text, ".", 1)


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse comma-separated IDs, preserving order and duplicates; skip blank and invalid tokens."""
    return array_compact(transform(_tokens(text), _parse_id_token))


def invalid_id_tokens(text: ColumnOrName) -> Column:
    """Return the non-blank tokens in a comma-separated list that are not valid IDs."""
    return F.filter(
        _tokens(text), lambda token: (token != "") & _parse_id_token(token).isNull()
    )


def _tokens(text: ColumnOrName) -> Column:
    return transform(split(text, ","), strip_space)


def _parse_id_token(token: Column) -> Column:
    integer_part = normalize_id(token)
    value = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("bigint")
    )
    return when(token.rlike(_DECIMAL_TOKEN), value)
