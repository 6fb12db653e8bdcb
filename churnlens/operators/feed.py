"""The account change feed: latest state, point-in-time state, merges and checks.

Each change record carries the account's full state after the change. The
feed is heavily skewed (one house account holds about a tenth of all rows),
so per-customer results use aggregates that combine partially on the map
side - ``max`` of a struct ordered (event_ts, load_ts, update_id) picks the
winning change - instead of a window that would sort a hot customer's rows in
one task. Such aggregates are also idempotent, so repeated deliveries of one
``update_id`` need no separate deduplication there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import flag_label, utc_date, utc_month, utc_year
from churnlens.functions.sketches import approx_distinct
from churnlens.functions.segments import LABEL_RULES
from churnlens.sources.tables import STATE_COLUMNS

STATE_OUTPUT = ["customer_id", "update_id", "event_ts"] + STATE_COLUMNS
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def winning_change(updates: DataFrame) -> F.Column:
    """The aggregate that keeps a customer's winning change as a struct."""
    return F.max(F.struct("event_ts", "load_ts", "update_id", *STATE_COLUMNS))


def latest_account_state(updates: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each customer's state after its winning change (optionally only changes up to ``as_of``).

    The winner has the greatest ``event_ts``, then ``load_ts``, then
    ``update_id``; lateness of loading does not matter.
    """
    if as_of is not None:
        updates = updates.where(F.col("event_ts") <= F.lit(as_of))
    return (
        updates.groupBy("customer_id")
        .agg(winning_change(updates).alias("_w"))
        .select("customer_id", "_w.update_id", "_w.event_ts", *[f"_w.{c}" for c in STATE_COLUMNS])
    )


def account_state_as_of(updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every account's state as it stood at ``as_of``, rebuilt from the feed."""
    return latest_account_state(updates, as_of)


def distinct_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """One row per ``update_id``, keeping ``columns`` (all columns when none are named).

    Repeated deliveries of an ``update_id`` are identical copies, so a
    ``distinct`` over the kept columns removes them. Keeping only the
    columns a report needs lets the scan read just those, and ``distinct``
    runs as a hash aggregation that drops copies before the shuffle.
    """
    if columns:
        updates = updates.select("update_id", *[c for c in columns if c != "update_id"])
    return updates.distinct()


def exits_by_month(updates: DataFrame) -> DataFrame:
    """Customers per UTC calendar month of their first change with ``exited = 1``."""
    first_exit = (
        updates.where(F.col("exited") == 1)
        .groupBy("customer_id")
        .agg(F.min("event_ts").alias("_first"))
    )
    return (
        first_exit.groupBy(
            utc_year("_first").alias("exit_year"), utc_month("_first").alias("exit_month")
        )
        .agg(F.count(F.lit(1)).alias("exited_customers"))
        .orderBy("exit_year", "exit_month")
    )


def late_update_report(updates: DataFrame, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Per UTC event day: distinct changes, changes loaded more than the threshold late,
    and the worst delay in whole seconds."""
    delay = F.unix_micros("load_ts") - F.unix_micros("event_ts")
    return (
        distinct_updates(updates, "event_ts", "load_ts")
        .withColumn("_delay", delay)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("total_updates"),
            F.count_if(F.col("_delay") > F.lit(threshold_seconds * 1_000_000)).alias("late_updates"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def daily_update_counts(updates: DataFrame) -> DataFrame:
    """Per UTC event day: distinct changes, distinct customers and exit records."""
    return (
        distinct_updates(updates, "event_ts", "customer_id", "exited")
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(F.col("exited") == 1).alias("exit_updates"),
        )
    )


def distinct_updated_customers_daily_approx(updates: DataFrame, exact_below: int = 200) -> DataFrame:
    """Per UTC event day: exact distinct changes and an estimate of distinct customers.

    The estimate is an HLL sketch per day, of fixed size however many
    customers change that day. Days whose estimate is at
    most ``exact_below`` are recounted exactly, which is cheap because those
    days hold few customers, so small counts are exact.
    """
    d = distinct_updates(updates, "event_ts", "customer_id").withColumn("event_date", utc_date("event_ts"))
    approx = d.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("updates"),
        approx_distinct(F.col("customer_id")).alias("_approx"),
    )
    small_days = approx.where(F.col("_approx") <= exact_below).select("event_date")
    # repeated deliveries cannot change a distinct-customer count, so the recount
    # filters the raw feed to the small days before anything is shuffled
    exact = (
        updates.select("customer_id", utc_date("event_ts").alias("event_date"))
        .join(small_days, "event_date", "left_semi")
        .groupBy("event_date")
        .agg(F.count_distinct("customer_id").alias("_exact"))
    )
    return approx.join(exact, "event_date", "left").select(
        "event_date",
        "updates",
        F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("approx_customers"),
    )


#: Where the change that an account's state comes from stands in the order of changes.
CHANGE_ORDER = {"last_event_ts": "event_ts", "last_load_ts": "load_ts", "last_update_id": "update_id"}
MERGED_COLUMNS = ["customer_id"] + STATE_COLUMNS + list(LABEL_RULES) + ["last_event_ts"]


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into the account table: the winning change replaces or inserts a row.

    Accounts without changes are kept unchanged; changed or new accounts take
    the winning change's state, with labels derived from its flags. The
    result has ``MERGED_COLUMNS`` and the rest of ``CHANGE_ORDER``. Where
    ``accounts`` has these columns from an earlier merge, a change replaces
    only an account whose own last change comes before it, so deliveries can
    be merged in any order. The aggregate over the feed is already
    hash-partitioned by ``customer_id``, so the full outer join shuffles only
    the account table.
    """
    latest = updates.groupBy("customer_id").agg(winning_change(updates).alias("_w"))
    for name, source in CHANGE_ORDER.items():
        if name not in accounts.columns:
            accounts = accounts.withColumn(name, F.lit(None).cast(updates.schema[source].dataType))
    merged = accounts.join(latest, "customer_id", "full_outer")
    wins = F.struct(*[F.col(f"_w.{c}").alias(c) for c in CHANGE_ORDER.values()]) >= F.struct(
        *[F.col(name).alias(c) for name, c in CHANGE_ORDER.items()]
    )
    changed = F.col("_w").isNotNull() & wins
    new = {c: F.col(f"_w.{c}") for c in STATE_COLUMNS}
    new |= {label: flag_label(label, F.col(f"_w.{flag}")) for label, (flag, _, _) in LABEL_RULES.items()}
    new |= {name: F.col(f"_w.{c}") for name, c in CHANGE_ORDER.items()}
    return merged.select(
        "customer_id", *[F.when(changed, value).otherwise(F.col(c)).alias(c) for c, value in new.items()]
    )


UNKNOWN_BROADCAST_LIMIT = 2_000_000


def unknown_customers(updates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids that appear in the feed but have no account row.

    The feed's ids are reduced to distinct values first (a partial
    aggregate, so a hot customer costs one row per map task), then
    anti-joined with the account ids; neither side of that join is skewed.
    """
    feed_ids = updates.select("customer_id").distinct()
    return feed_ids.join(accounts.select("customer_id"), "customer_id", "left_anti")


def validate_account_updates(
    updates: DataFrame, accounts: DataFrame, broadcast_limit: int = UNKNOWN_BROADCAST_LIMIT
) -> DataFrame:
    """Every distinct change with the first rule it fails, or NULL when accepted.

    Rules in order: ``unknown_customer``, ``exited_missing``, ``bad_flag``,
    ``score_out_of_range``. The feed is never shuffled by customer: the set
    of unknown customers is counted and, when it is within
    ``broadcast_limit`` ids, broadcast to the changes; otherwise it is
    joined by a shuffle, where adaptive execution splits a hot customer's
    partition.
    """
    unknown = unknown_customers(updates, accounts).withColumn("_unknown", F.lit(True))
    if unknown.count() <= broadcast_limit:
        unknown = F.broadcast(unknown)
    d = distinct_updates(updates).join(unknown, "customer_id", "left")

    def bad(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)

    score = F.col("credit_score")
    reason = (
        F.when(F.col("_unknown").isNotNull(), F.lit("unknown_customer"))
        .when(F.col("exited").isNull(), F.lit("exited_missing"))
        .when(bad("has_credit_card") | bad("is_active_member") | bad("exited"), F.lit("bad_flag"))
        .when(score.isNotNull() & ~score.between(300, 850), F.lit("score_out_of_range"))
    )
    return d.select(
        "update_id", "customer_id", "event_ts", reason.alias("reason"), *STATE_COLUMNS, "load_ts", "channel"
    )


def balance_change_summary(updates: DataFrame) -> DataFrame:
    """Per customer: number of distinct changes, first and last recorded balance and the drain.

    The first and last changes are the ``min`` and ``max`` of the change
    struct, so the summary aggregates partially and a hot customer never
    lands whole in one task.
    """
    change = F.struct("event_ts", "load_ts", "update_id", "balance")
    return (
        updates.groupBy("customer_id")
        .agg(
            F.count_distinct("update_id").alias("updates"),
            F.min(change).alias("_first"),
            F.max(change).alias("_last"),
        )
        .select(
            "customer_id",
            "updates",
            F.col("_first.event_ts").alias("first_event_ts"),
            F.col("_first.balance").alias("first_balance"),
            F.col("_last.event_ts").alias("last_event_ts"),
            F.col("_last.balance").alias("last_balance"),
            (F.col("_last.balance") - F.col("_first.balance")).alias("balance_change"),
        )
    )


def feed_channel_mix(updates: DataFrame) -> DataFrame:
    """Distinct changes per UTC month and loading channel, with the channel's share of the month."""
    counts = (
        distinct_updates(updates, "event_ts", "channel")
        .groupBy(
            utc_year("event_ts").alias("event_year"),
            utc_month("event_ts").alias("event_month"),
            "channel",
        )
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    from pyspark.sql import Window

    month = Window.partitionBy("event_year", "event_month")
    return counts.withColumn(
        "share_of_month", F.col("updates").cast("double") / F.sum("updates").over(month)
    ).orderBy("event_year", "event_month", F.asc_nulls_last("channel"))
