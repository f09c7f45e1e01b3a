"""Order-dependent operators over a long sequence of rows that avoid a single-partition sort.

The sequence is split into consecutive blocks that are processed in parallel. Only the first and
last item of each block move to a shared window partition (`_lane`), where results are merged across
block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.dates import duration_literal, time_literal, time_bucket
from indexwarden.operators.frames import union_all

_SLOTS_PER_BLOCK = 1024


def slot_block(slot: Column) -> Column:
    """Return a time slot's block index; each block holds a fixed number of consecutive slots."""
    return F.floor(slot / _SLOTS_PER_BLOCK)


def with_next_value(slots: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the next row's `value_col` as `output_col`, ordering by the unique `slot` column."""
    block_window = Window.partitionBy("_block").orderBy("slot")
    lane_window = Window.partitionBy("_lane").orderBy("slot")
    flagged = slots.withColumn("_block", slot_block(F.col("slot"))).withColumns(
        {
            "_is_first": F.lag("slot").over(block_window).isNull(),
            "_is_last": F.lead("slot").over(block_window).isNull(),
            output_col: F.lead(value_col).over(block_window),
        }
    )
    next_value = F.when(
        F.col("_is_last"), F.lead(value_col).over(lane_window)
    ).otherwise(F.col(output_col))
    return (
        flagged.withColumn("_lane", _lane(F.col("_is_first") | F.col("_is_last")))
        .withColumn(output_col, next_value)
        .select(*slots.columns, output_col)
    )


def find_event_gaps(
    events: DataFrame,
    order: Sequence[str],
    max_gap: timedelta,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the pairs of consecutive events that are more than `max_gap` apart.

    The first `order` column must be the event time. Each pair is returned as the structs `before`
    and `after` of the `order` columns. `since` and `until` restrict the time range and also check
    the gap before the first or after the last event, using a sentinel struct with only the time.

    No such gap fits inside a time slot of width `max_gap`, so the events are first reduced to the
    first and last of each slot.
    """
    time_col = order[0]
    event = F.struct(*order)
    events = events.where(F.col(time_col).isNotNull())
    boundary_slots = []
    if since:
        events = events.where(F.col(time_col) >= time_literal(since))
        boundary_slots.append(
            _build_boundary_slot(events, order, since, max_gap, offset=-1)
        )
    if until:
        events = events.where(F.col(time_col) <= time_literal(until))
        boundary_slots.append(
            _build_boundary_slot(events, order, until, max_gap, offset=1)
        )
    slots = events.groupBy(time_bucket(F.col(time_col), max_gap).alias("slot")).agg(
        F.min(event).alias("first"), F.max(event).alias("before")
    )
    return (
        with_next_value(union_all([slots, *boundary_slots]), "first", "after")
        .where(
            F.col("after")[time_col] - F.col("before")[time_col]
            > duration_literal(max_gap)
        )
        .select("before", "after")
    )


def aggregate_segments(
    df: DataFrame,
    order: Sequence[str],
    closes: Column,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
    block: Column | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Aggregate each segment of consecutive rows, up to and including a row where `closes` is true.

    `measures` maps each output column to an aggregate function and its input. The function must be
    able to merge its own partial results, like `F.min`, `F.max` and `F.sum`. `block` indexes
    consecutive blocks of bounded size. It defaults to range partitions, which stay balanced even if
    most rows share a timestamp. `having` filters the result and is applied before merging across
    blocks where possible.
    """
    if block is None:
        df = df.repartitionByRange(*order)
        block = F.spark_partition_id()
    flagged = df.withColumns({"_block": block, "_closes": closes})
    partial_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
    ]
    final_aggs = [
        agg_func(F.col(name)).alias(name) for name, (agg_func, _) in measures.items()
    ]
    partials = (
        flagged.withColumn("_piece", _segment_index("_block", order))
        .groupBy("_block", "_piece")
        .agg(F.bool_or("_closes").alias("_closes"), *partial_aggs)
    )
    is_boundary = (F.col("_piece") == 0) | ~F.col("_closes")
    result_filter = F.lit(True) if having is None else having
    return (
        partials.where(is_boundary | result_filter)
        .withColumn("_lane", _lane(is_boundary))
        .withColumn("_stretch", _segment_index("_lane", ["_block", "_piece"]))
        .groupBy("_lane", "_stretch")
        .agg(*final_aggs)
        .select(*measures)
        .where(result_filter)
    )


def _lane(is_boundary: Column) -> Column:
    """Return the window partition key: null for block boundary rows, otherwise the block index."""
    return F.when(~is_boundary, F.col("_block"))


def _segment_index(partition_col: str, order: Sequence[str]) -> Column:
    window = Window.partitionBy(partition_col).orderBy(*order)
    return F.count_if("_closes").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _build_boundary_slot(
    events: DataFrame,
    order: Sequence[str],
    boundary: datetime,
    slot_width: timedelta,
    offset: int,
) -> DataFrame:
    """Build a slot just outside the observed range, with a single sentinel event at `boundary`."""
    null_fields = [
        F.lit(None).cast(events.schema[name].dataType).alias(name) for name in order[1:]
    ]
    sentinel = F.struct(time_literal(boundary).alias(order[0]), *null_fields)
    return events.sparkSession.range(1, numPartitions=1).select(
        (time_bucket(time_literal(boundary), slot_width) + offset).alias("slot"),
        sentinel.alias("first"),
        sentinel.alias("before"),
    )
