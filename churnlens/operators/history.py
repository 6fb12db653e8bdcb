"""The states that accounts were in, each with the period in which it held.

A customer's timeline has one row per event time: its winning change. A row
starts a period if its state differs from the row before it. Rows that repeat
the state before them are kept as well, since a change that arrives late can
fall between the two and then makes the repeated state a period of its own.

Rows are compared with their neighbours in stretches: ranges of the table
sorted by customer and time, of about equal size. A busy account fills many
stretches, and only their edges are carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.tables import STATE_COLUMNS

#: What the timeline keeps of every change, in the order in which changes win.
TIMELINE = ["customer_id", "event_ts", "load_ts", "update_id", *STATE_COLUMNS]
KEY = ["customer_id", "event_ts"]
HISTORY = ["customer_id", "valid_from", "valid_to", *STATE_COLUMNS]


def counting_changes(changes: DataFrame) -> DataFrame:
    """The change that counts for each customer and event time: the one loaded last, then with the greatest id.

    Repeated deliveries and already counted changes may be among ``changes``.
    """
    winner = F.max(F.struct("load_ts", "update_id", *STATE_COLUMNS)).alias("winner")
    return changes.groupBy(*KEY).agg(winner).select(*KEY, "winner.*")


def in_stretches(timeline: DataFrame) -> DataFrame:
    """``timeline`` sorted by customer and time over all tasks, with the number of each row's ``stretch``.

    Write the result before use: sorting again may cut the stretches elsewhere.
    """
    return timeline.repartitionByRange(*KEY).withColumn("stretch", F.spark_partition_id())


def with_neighbour(rows: DataFrame, value: str, name: str, ahead: bool) -> DataFrame:
    """``rows`` with the ``value`` of the customer's next row (``ahead``) or the one before it as ``name``.

    The neighbour of a stretch's outermost row is the edge of another stretch.
    At most one customer crosses from a stretch to the next, so there are
    fewer such edges than stretches and they can be broadcast.
    """
    beside, nearest = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    customer = Window.partitionBy("customer_id").orderBy("stretch")
    edges = rows.groupBy("customer_id", "stretch").agg(nearest(value, "event_ts").alias("edge"))
    edges = edges.withColumn("edge", beside("edge").over(customer)).where("edge is not null")
    inside = Window.partitionBy("customer_id", "stretch").orderBy("event_ts")
    joined = rows.withColumn(name, beside(value).over(inside)).join(F.broadcast(edges), ["customer_id", "stretch"], "left")
    return joined.withColumn(name, F.coalesce(name, "edge")).drop("edge")


def with_periods(stretches: DataFrame) -> DataFrame:
    """The timeline with ``starts``, whether a row starts a period, and the period's end in ``valid_to``.

    ``valid_to`` is null for the period that still holds and for rows that
    start none.
    """
    state: Column = F.struct(*STATE_COLUMNS)
    rows = with_neighbour(stretches.withColumn("state", state), "state", "before", ahead=False)
    rows = rows.withColumn("starts", ~F.col("state").eqNullSafe(F.col("before"))).drop("state", "before")
    started = with_neighbour(rows.where("starts"), "event_ts", "valid_to", ahead=True)
    repeated = rows.where("not starts").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return started.unionByName(repeated).select(*TIMELINE, "starts", "valid_to")


def history_periods(timeline: DataFrame) -> DataFrame:
    """The history that a timeline with periods tells: one row per state that started."""
    return timeline.where("starts").withColumnRenamed("event_ts", "valid_from").select(*HISTORY)
