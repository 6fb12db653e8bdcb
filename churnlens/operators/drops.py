"""Balances that fell by half or more within a week.

The peak before a change is put together from three parts: the whole hours in
between, the change's own hour up to it, and the rest of the hour a week
earlier. Only the whole hours are looked at per customer, as one number each.
All single changes are compared within one customer's hour, so a busy account
spreads over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_HOURS = 168
HOUR_MICROS = 3_600_000_000
BALANCE_CHANGE = ["update_id", "customer_id", "event_ts", "balance"]


def balance_drops(updates: DataFrame) -> DataFrame:
    """Changes whose balance is at most half of ``peak_balance``, the customer's greatest one in the week before.

    The week includes its first instant, but not changes at the same time.
    Null balances are left out and a peak must be above 0.
    """
    known = updates.where("balance is not null").select(*BALANCE_CHANGE).distinct()
    known = known.withColumn("at", F.unix_micros("event_ts")).withColumn("hour", F.floor(F.unix_seconds("event_ts") / 3600))

    hours = Window.partitionBy("customer_id").orderBy("hour").rangeBetween(1 - WEEK_HOURS, -1)
    between = known.groupBy("customer_id", "hour").agg(F.max("balance").alias("highest"))
    between = between.select("customer_id", "hour", F.max("highest").over(hours).alias("between"))

    # Last week's changes, moved forward by a week, meet this week's in the same hour.
    moved = known.select(
        "customer_id",
        (F.col("at") + WEEK_HOURS * HOUR_MICROS).alias("at"),
        (F.col("hour") + WEEK_HOURS).alias("hour"),
        F.col("balance").alias("old_balance"),
    )
    hour = Window.partitionBy("customer_id", "hour")
    up_to_it = hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    week_ago = hour.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = known.unionByName(moved, allowMissingColumns=True)
    met = met.withColumn("before", F.max("balance").over(up_to_it)).withColumn("first", F.max("old_balance").over(week_ago))
    peaks = met.where("update_id is not null").join(between, ["customer_id", "hour"], "left")
    peaks = peaks.withColumn("peak_balance", F.greatest("between", "before", "first"))
    return peaks.where("peak_balance > 0 and balance * 2 <= peak_balance").select(*BALANCE_CHANGE, "peak_balance")


def changes_around(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The changes in ``history`` of the same customers in the weeks of those that ``arrived``, and a week before and after."""
    week = F.floor(F.unix_seconds("event_ts") / (WEEK_HOURS * 3600))
    span = arrived.agg(F.min("event_ts") - F.expr("interval 9 days"), F.max("event_ts") + F.expr("interval 9 days")).first()
    near = F.explode(F.sequence(F.col("week") - 1, F.col("week") + 1)).alias("week")
    touched = arrived.select("customer_id", week.alias("week")).distinct().select("customer_id", near)
    close = history.where(F.col("event_ts").between(*[F.lit(t).cast("timestamp") for t in span]))
    return close.withColumn("week", week).join(touched, ["customer_id", "week"], "left_semi").select(*BALANCE_CHANGE)
