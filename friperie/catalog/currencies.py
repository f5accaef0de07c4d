"""Convert foreign-currency prices to euros."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, year

from friperie.functions.numbers import is_finite, is_valid_price
from friperie.functions.times import day_of
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.reshape import union_by_name
from friperie.operators.sequences import with_previous
from friperie.sources.scratch import materialize

EURO = "EUR"


def with_euro_prices(sightings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_date`, `eur_per_unit` and `price_eur` using the latest rate as of each row's date.

    The effective rate is resolved once per currency and day, then joined to the sightings. Rows
    already in euros, which are the majority, bypass that join.
    """
    is_foreign = ~coalesce(col("price_currency") == EURO, lit(True))
    foreign_rows = sightings.filter(is_foreign).withColumn(
        "_day", day_of("collected_at")
    )
    join_keys = ["price_currency", "_day"]

    valid_rates = keep_latest(
        rates.filter(is_valid_price("eur_per_unit")),
        ["currency", "rate_date"],
        ["rate_id"],
    )
    rate = struct("rate_date", "eur_per_unit")
    quotes = valid_rates.select("currency", "rate_date", rate).toDF(*join_keys, "rate")
    timeline = union_by_name(quotes, foreign_rows.select(*join_keys).distinct())
    is_lookup = col("rate").isNull()
    timeline = with_previous(
        materialize(timeline, "rates"),
        join_keys[:1],
        ["_day", is_lookup],
        year("_day"),
        "rate",
        "in_force",
    )
    daily_rates = materialize(
        timeline.filter(is_lookup).select(*join_keys, "in_force.*"), "daily-rates"
    )

    identity_rate = when(col("price_currency") == EURO, 1.0)
    with_rates = union_by_name(
        join_lookup(foreign_rows, daily_rates, join_keys).drop("_day"),
        sightings.filter(~is_foreign).withColumn("eur_per_unit", identity_rate),
    )
    price_eur = col("price_amount") * col("eur_per_unit")
    return with_rates.withColumn("price_eur", when(is_finite(price_eur), price_eur))
