"""Incremental collection state: track each feed's last-seen listing and find newer items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)

from friperie.catalog.items import FEED, SCAN, parse_items
from friperie.operators.joins import join_lookup
from friperie.operators.latest import keep_latest
from friperie.operators.paging import latest_fetches
from friperie.sources.stored import KeyedTable


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each feed's `last_seen_item_id` and `updated_at`."""
    return KeyedTable(spark, path, FEED, part_by="brand_id")


def build_state_updates(first_pages: DataFrame) -> DataFrame:
    """Build a state row, including `run_id`, from each first page with a non-null `top_id`."""
    with_top_id = first_pages.filter(col("top_id").isNotNull())
    column_mapping = {"top_id": "last_seen_item_id", "fetched_at": "updated_at"}
    return with_top_id.select(*FEED, *column_mapping, "run_id").withColumnsRenamed(
        column_mapping
    )


def of_latest_run(state_rows: DataFrame) -> DataFrame:
    """Keep each feed's row from its latest run, so a late-arriving run cannot revert the state."""
    return keep_latest(state_rows, FEED, ["run_id"])


def update_state(state: KeyedTable, pages: DataFrame) -> DataFrame:
    """Upsert feed state from the first pages of targeted runs, leaving other feeds unchanged.

    Returns the new state with each feed's `action`: 'inserted', 'updated' or 'kept'.
    """
    first_pages = pages.filter((col("page_no") == 1) & col("cats_arg").isNotNull())
    top_id = get(parse_items(["id"]), 0)["id"].alias("top_id")
    first_pages = first_pages.select(*SCAN, "page_no", "page_id", "fetched_at", top_id)
    updates = of_latest_run(build_state_updates(latest_fetches(first_pages, SCAN)))
    previous = state.read() if state.exists() else updates.limit(0)
    state.upsert(updates)

    upserted = state.read_write(state.writes()[-1].label)
    existing_feeds = previous.select(*FEED, lit("updated").alias("action"))
    changed = upserted.join(existing_feeds, list(FEED), "left").fillna(
        {"action": "inserted"}
    )
    unchanged = previous.join(upserted, list(FEED), "left_anti").withColumn(
        "action", lit("kept")
    )
    return changed.drop("run_id").unionByName(unchanged.drop("run_id"))


def unseen_items(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Return the items in each scan that precede its feed's last-seen id, using a row-level cutoff.

    A scan that does not contain that id returns all its items, with `reached` false.
    """
    items = parse_items(["id", "title"]).alias("items")
    latest = latest_fetches(pages.select(*SCAN, "page_no", "page_id", items), SCAN)
    last_seen_pos = array_position("items.id", col("last_seen_item_id")) - 1
    cutoff = when(
        last_seen_pos >= 0, struct("page_no", last_seen_pos.cast("int").alias("pos"))
    )
    cutoffs = (
        join_lookup(latest, state, FEED, "inner")
        .groupBy(*SCAN)
        .agg(F.min(cutoff).alias("cut"))
    )
    return (
        join_lookup(latest, cutoffs, SCAN, nulls_match=True)
        .select("*", posexplode_outer("items").alias("pos", "item"))
        .filter(col("pos").isNotNull())
        .filter(col("cut").isNull() | (struct("page_no", "pos") < col("cut")))
        .select(
            "page_id", "pos", *SCAN, "item.*", col("cut").isNotNull().alias("reached")
        )
    )
