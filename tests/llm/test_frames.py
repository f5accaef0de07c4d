"""Test the Bloom filter, which keeps all members and drops most other rows without a shuffle."""

import pytest
from pyspark.sql.functions import xxhash64

from friperie.llm import frames
from friperie.llm.frames import sifted
from tests.llm.support import with_conflicting_columns
from tests.support import values


@pytest.mark.parametrize(
    "cells, most_strangers", [(1, 18_000), (420, 360), (1 << 21, 0)]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, cells, most_strangers):
    monkeypatch.setattr(frames, "FILTER_CELLS", cells)
    df = with_conflicting_columns(spark.range(20_000), "cell", "bits")
    filtered = sifted(df, spark.range(2_000), xxhash64("id"))
    ids = values(filtered, "id")
    assert filtered.columns == df.columns
    assert ids[:2_000] == list(range(2_000)) and len(ids) <= 2_000 + most_strangers


def test_empty_bloom_filter_drops_all_rows(spark):
    assert sifted(spark.range(100), spark.range(0), xxhash64("id")).isEmpty()
