"""Bag-of-terms feature extraction shared by all listing models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    transform,
)

from friperie.functions.expressions import ColumnOrName, let
from friperie.functions.text import fold_case_and_accents, alphanumeric_tokens

# Default number of hash buckets. Every term maps to a bucket, so none are dropped.
FEATURE_WIDTH = 1 << 15


def tokenize_text(text: ColumnOrName) -> Column:
    """Split the full text into case-folded tokens, stripping accents and punctuation."""
    return alphanumeric_tokens(fold_case_and_accents(text))


def unigrams_and_bigrams(text: ColumnOrName) -> Column:
    """Return the text's unigrams and bigrams, using '^' as the start token for the first bigram."""

    def append_bigrams(tokens: Column) -> Column:
        def build_bigram(token: Column, index: Column) -> Column:
            return concat_ws(" ", coalesce(get(tokens, index - 1), lit("^")), token)

        return concat(tokens, transform(tokens, build_bigram))

    return let(tokenize_text(text), append_bigrams)


def attribute_terms(*columns: str) -> Column:
    """Encode each column as a `<name>=value` term, treating null as a separate category."""
    return array(*(concat_ws("=", lit(f"<{name}>"), lower(name)) for name in columns))


def bag_of_terms(*terms: Column) -> Column:
    """Concatenate term arrays into the `terms` input column for `vectorizer`."""
    return concat(*terms)


def vectorizer(
    num_features: int = FEATURE_WIDTH, output: str = "features"
) -> HashingTF:
    """Build a binary `HashingTF` over `terms`. Hashing needs no vocabulary, avoiding a shuffle."""
    return HashingTF(
        inputCol="terms", outputCol=output, numFeatures=num_features, binary=True
    )
