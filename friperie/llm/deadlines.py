"""Exact, distributed earliest-deadline-first scheduling using only Spark SQL functions.

Blocks are enqueued in release order, and each slot goes to the block with the earliest deadline.
Arrivals are partitioned into ranges, each depending on earlier ones only through its initial queue:

1. Simulate each range independently, starting from an empty queue.
2. Scan the results once to compute the actual initial queues. A carried-over block can use any slot
   in a range, so it competes with the blocks scheduled there, and the latest deadlines stay queued.
3. Rerun each range from its actual initial queue, which gives the same slots as a sequential run.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from friperie.functions.expressions import let
from friperie.functions.numbers import floor_div
from friperie.llm.frames import with_group_index
from friperie.sources.scratch import materialize

# Process a range's arrivals in batches of this size, so each arrival copies only short arrays.
_BATCH = 32
_MAX_TIME = (1 << 63) - 1
# Blocks sort by these fields, earliest deadline first.
_FIELDS = ("deadline", "lane", "block", "release")
_BLOCK_TYPE = f"struct<{','.join(f'{name}:bigint' for name in _FIELDS)}>"
_QUEUE_TYPE = f"array<{_BLOCK_TYPE}>"
_SERVED_TYPE = f"array<struct<slot:bigint,of:{_BLOCK_TYPE}>>"


def earliest_deadline_first(
    blocks: DataFrame, num_blocks: int, num_lanes: int
) -> DataFrame:
    """Assign a `slot` to each (`lane`, `block`) based on its `release` and `deadline`.

    All deadlines must be feasible. Ties are broken by lane. `num_blocks` and `num_lanes` do not
    affect the result: they size the ranges so that neither a single range nor the scan over all
    ranges holds much more than sqrt(num_blocks * num_lanes) blocks.
    """
    ranges = materialize(
        _group_arrivals_by_range(blocks, math.isqrt(num_blocks * num_lanes) + 1),
        "ranges",
    )
    ranges = ranges.join(materialize(_initial_range_states(ranges), "queues"), "range")
    final_state = _run(col("arrivals"), col("clock"), col("queue"))
    return (
        ranges.select(inline_outer(final_state["log"]))
        .select("of.*", "slot")
        .dropna(subset="slot")
    )


def _group_arrivals_by_range(blocks: DataFrame, range_size: int) -> DataFrame:
    """Collect the `arrivals` for each `range`, adding a final sentinel block to drain the queue."""
    sentinel = blocks.sparkSession.range(1).select(
        *(lit(_MAX_TIME).alias(name) for name in _FIELDS)
    )
    blocks = materialize(
        blocks.select(*_FIELDS).union(sentinel).withColumn("all", lit(0)), "blocks"
    )
    order_by = [col(name) for name in ("release", "lane", "block")]
    blocks = with_group_index(
        blocks, "all", floor_div("release", range_size), order_by, "place"
    )
    arrivals = sort_array(collect_list(struct("place", struct(*_FIELDS).alias("of"))))
    by_range = blocks.groupBy(floor_div("place", range_size).alias("range"))
    return by_range.agg(arrivals["of"].alias("arrivals"))


def _initial_range_states(ranges: DataFrame) -> DataFrame:
    """Compute the initial `clock` and `queue` of each `range` from the preceding ranges."""
    first_release, last_release = (
        element_at("arrivals", index)["release"] for index in (1, -1)
    )

    def summarize_range(state: Column) -> Column:
        # Blocks due within the range cannot be deferred, which leaves one deferrable block per lane.
        deferrable = F.filter(
            state["log"]["of"], lambda block: block["deadline"] > last_release
        )
        available_slots = (
            last_release - first_release - size(state["log"]) + size(deferrable)
        )
        fields = dict(
            first=first_release,
            last=last_release,
            room=available_slots,
            movable=deferrable,
            waiting=state["queue"],
        )
        return struct("range", *(value.alias(name) for name, value in fields.items()))

    def advance_state(state: Column, summary: Column) -> Column:
        queue = _queue_tail(state["queue"], summary["first"] - state["clock"])
        remaining = let(
            _merge_queues(queue, summary["movable"]),
            lambda merged: _queue_tail(merged, summary["room"]),
        )
        log = array_append(
            state["log"], _state(state["clock"], state["queue"], summary["range"])
        )
        return _state(
            summary["last"], _merge_queues(remaining, summary["waiting"]), log
        )

    range_summary = let(
        _run(col("arrivals"), first_release, _empty_array(_QUEUE_TYPE)), summarize_range
    )
    summaries = ranges.select(range_summary.alias("own"))
    summaries = summaries.agg(sort_array(collect_list("own")).alias("all"))
    log = _empty_array(f"array<struct<clock:bigint,queue:{_QUEUE_TYPE},log:bigint>>")
    final_state = aggregate(
        "all",
        _state(lit(0).cast("bigint"), _empty_array(_QUEUE_TYPE), log),
        advance_state,
    )
    return summaries.select(inline_outer(final_state["log"])).toDF(
        "clock", "queue", "range"
    )


def _run(arrivals: Column, clock: Column, queue: Column) -> Column:
    """Run the scheduler from `clock` up to the last release, recording slot assignments in `log`."""

    def process_arrival(state: Column, block: Column) -> Column:
        num_slots = block["release"] - state["clock"]
        assignments = transform(
            _queue_head(state["queue"], num_slots),
            lambda scheduled, offset: struct(
                (state["clock"] + offset).alias("slot"), scheduled.alias("of")
            ),
        )
        pending = _merge_queues(_queue_tail(state["queue"], num_slots), array(block))
        return _state(block["release"], pending, concat(state["log"], assignments))

    def process_batch(state: Column, batch: Column) -> Column:
        num_slots = element_at(batch, -1)["release"] - state["clock"]

        def merge_batch_result(result: Column) -> Column:
            pending = _merge_queues(
                result["queue"], _queue_tail(state["queue"], num_slots)
            )
            return _state(
                result["clock"], pending, array_append(state["log"], result["log"])
            )

        batch_state = _state(
            state["clock"],
            _queue_head(state["queue"], num_slots),
            _empty_array(_SERVED_TYPE),
        )
        return aggregate(batch, batch_state, process_arrival, merge_batch_result)

    def flatten_log(state: Column) -> Column:
        return _state(state["clock"], state["queue"], flatten(state["log"]))

    batch_starts = sequence(lit(1), size(arrivals), lit(_BATCH))
    batches = transform(batch_starts, lambda start: F.slice(arrivals, start, _BATCH))
    initial_state = _state(clock, queue, _empty_array(f"array<{_SERVED_TYPE}>"))
    return aggregate(batches, initial_state, process_batch, flatten_log)


def _state(clock: Column, queue: Column, log: Column) -> Column:
    return struct(clock.alias("clock"), queue.alias("queue"), log.alias("log"))


def _empty_array(data_type: str) -> Column:
    return array().cast(data_type)


def _merge_queues(left: Column, right: Column) -> Column:
    return sort_array(concat(left, right))


def _queue_head(queue: Column, num_slots: Column) -> Column:
    """Return the blocks scheduled in the next `num_slots` slots."""
    return F.slice(queue, 1, least(num_slots, size(queue)).cast("int"))


def _queue_tail(queue: Column, num_slots: Column) -> Column:
    """Return the blocks still queued after `num_slots` slots."""
    return F.slice(queue, least(num_slots, size(queue)).cast("int") + 1, size(queue))
