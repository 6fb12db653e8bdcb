"""Streaming jobs over the account change feed and customer deliveries.

The queries run with ``availableNow`` triggers by default: they process
everything that has arrived, in as many micro-batches as the source limits
allow, and stop. Run again later with the same ``root``, they resume from the
checkpoint and process only new files.

State grows with the number of keys (customers, change ids, or event days
and customers), not with the number of records: late records at any delay
are still applied, so no watermark evicts state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnlens.functions import parse_join_date, utc_date
from churnlens.operators.drops import BALANCE_CHANGE, balance_drops, changes_around
from churnlens.operators.feed import winning_change
from churnlens.sources.layers import LayeredTable
from churnlens.sources.storage import VersionedTable, work_path
from churnlens.sources.tables import ACCOUNT_UPDATES, STATE_COLUMNS, stream_table


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its output tables.

    ``queries`` holds the started streaming queries; with ``once=False`` they
    keep running until the caller stops them (``query.stop()``).
    """

    root: str
    queries: list = field(default_factory=list)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def checkpoint_for(self, query: str) -> str:
        return f"{self.root}/checkpoint/{query}"

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/{name}")


def _run(query_builder, run: StreamRun, once: bool = True, checkpoint: str | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint or run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    run.queries.append(query)
    if once:
        query.awaitTermination()
    return query


LATEST_COLUMNS = ["customer_id", "update_id", "event_ts"] + STATE_COLUMNS


def latest_state_table(spark: SparkSession, run: StreamRun) -> LayeredTable:
    """The table of latest account states that a run maintains."""
    schema = StructType([ACCOUNT_UPDATES[c] for c in LATEST_COLUMNS])
    return LayeredTable(spark, f"{run.root}/state", ["customer_id"], schema)


def run_stream_latest_account_state(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamRun:
    """Maintain each customer's latest account state as an upsert table.

    A streaming aggregation keeps, per customer, the ``max`` of the change
    struct (event_ts, load_ts, update_id, state). In update mode each
    micro-batch emits only the customers it changed, and ``foreachBatch``
    writes just these as the next layer of the state table, whose readers take
    each customer's newest row. ``max`` is idempotent and order-free, so
    repeated deliveries, late records and any batching give the same final
    table.
    """
    run = StreamRun(root or work_path(spark, "stream_latest_account_state"))
    table = latest_state_table(spark, run)
    updates = stream_table(spark, source, "account_updates", max_files_per_trigger)
    latest = updates.groupBy("customer_id").agg(winning_change(updates).alias("_w")).select(
        "customer_id", "_w.update_id", "_w.event_ts", *[f"_w.{c}" for c in STATE_COLUMNS]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id + 1)

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), run, once)
    return run


def stream_latest_account_state(spark: SparkSession, source: str) -> DataFrame:
    """The latest account state table after streaming the whole change feed."""
    run = run_stream_latest_account_state(spark, source)
    return latest_state_table(spark, run).read()


def run_stream_daily_update_counts(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamRun:
    """Keep per-day counts of changes, distinct customers and exit records current.

    Two streaming queries share the source, each with its own checkpoint:

    * changes are deduplicated on ``update_id`` by the state store and
      counted per event day (all changes, and those with ``exited = 1``);
    * (event day, customer) pairs are deduplicated by the state store and
      counted per day; repeated deliveries cannot add a pair, so this needs
      no change-level deduplication.

    In update mode each micro-batch emits only the days it touched, with
    their running totals, and ``foreachBatch`` upserts those day rows. A
    late record therefore revises its day, and each micro-batch rewrites
    one row per day, not per customer.
    """
    run = StreamRun(root or work_path(spark, "stream_daily_update_counts"))
    updates_table = run.table(spark, "day_updates")
    customers_table = run.table(spark, "day_customers")
    updates = stream_table(spark, source, "account_updates", max_files_per_trigger)
    per_day_updates = (
        updates.dropDuplicates(["update_id"])
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_if(F.col("exited") == 1).alias("exit_updates"),
        )
    )
    per_day_customers = (
        updates.select(utc_date("event_ts").alias("event_date"), "customer_id")
        .dropDuplicates(["event_date", "customer_id"])
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("customers"))
    )

    def upsert_into(table: VersionedTable):
        def upsert(batch: DataFrame, batch_id: int) -> None:
            table.upsert_batch(batch, ["event_date"], batch_id + 1)

        return upsert

    _run(
        per_day_updates.writeStream.outputMode("update").foreachBatch(upsert_into(updates_table)),
        run,
        once,
        run.checkpoint_for("updates"),
    )
    _run(
        per_day_customers.writeStream.outputMode("update").foreachBatch(upsert_into(customers_table)),
        run,
        once,
        run.checkpoint_for("customers"),
    )
    return run


def daily_counts_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The published daily counts: the two per-day tables joined on the day."""
    updates = run.table(spark, "day_updates").read()
    customers = run.table(spark, "day_customers").read()
    return updates.join(customers, "event_date", "full_outer").select(
        "event_date",
        F.col("updates").cast("bigint").alias("updates"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("exit_updates").cast("bigint").alias("exit_updates"),
    )


def stream_daily_update_counts(spark: SparkSession, source: str) -> DataFrame:
    """Daily change counts after streaming the whole change feed."""
    return daily_counts_table(spark, run_stream_daily_update_counts(spark, source))


def run_stream_joiners_by_month(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamRun:
    """Keep monthly joiner counts current as customer deliveries arrive.

    Customers delivered again are dropped by streaming deduplication on
    ``customer_id``; the month counts are a streaming aggregation whose
    complete result (one row per month, a few hundred at most) is written as
    a new version each micro-batch.
    """
    run = StreamRun(root or work_path(spark, "stream_joiners_by_month"))
    table = run.table(spark, "months")
    deliveries = stream_table(spark, source, "customerinfo", max_files_per_trigger)
    joined_on = parse_join_date("bank_doj")
    months = (
        deliveries.dropDuplicates(["customer_id"])
        .groupBy(F.year(joined_on).alias("joining_year"), F.month(joined_on).alias("joining_month"))
        .agg(F.count(F.lit(1)).alias("num_of_customers"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id + 1)

    _run(months.writeStream.outputMode("complete").foreachBatch(publish), run, once)
    return run


def stream_joiners_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly joiner counts after streaming all customer deliveries."""
    run = run_stream_joiners_by_month(spark, source)
    return (
        run.table(spark, "months")
        .read()
        .orderBy(F.asc_nulls_first("joining_year"), F.asc_nulls_first("joining_month"))
    )


BALANCE_SCHEMA = StructType([ACCOUNT_UPDATES[c] for c in BALANCE_CHANGE])
ALERT_SCHEMA = StructType([*BALANCE_SCHEMA, StructField("peak_balance", ACCOUNT_UPDATES["balance"].dataType)])


def balance_alerts_table(spark: SparkSession, run: StreamRun) -> LayeredTable:
    """The alerts that a run has raised; the layer of a version holds those new or raised higher in it."""
    return LayeredTable(spark, f"{run.root}/alerts", ["update_id"], ALERT_SCHEMA)


def run_stream_balance_drop_alerts(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamRun:
    """Raise an alert for each change whose balance is half or less of the week's peak before it.

    Every micro-batch joins the stored changes, and those within a week of it
    are looked at again, since a late change can be the peak of others. More
    changes can only raise a peak. So an alert is written when it is new or
    its peak grew, none is ever withdrawn, and any order of arrival ends in
    the same table. A micro-batch that is run again after a stop compares
    with the alerts before it and writes the same ones.
    """
    run = StreamRun(root or work_path(spark, "stream_balance_drop_alerts"))
    alerts = balance_alerts_table(spark, run)
    # All of these are keys, so filters reach the stored files before repeated deliveries are merged.
    history = LayeredTable(spark, f"{run.root}/balances", BALANCE_CHANGE[:3], BALANCE_SCHEMA)
    updates = stream_table(spark, source, "account_updates", max_files_per_trigger).where("balance is not null")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        history.commit(batch.select(*BALANCE_CHANGE).distinct(), version)
        arrived = history.changes.read(version, BALANCE_SCHEMA)
        found = balance_drops(changes_around(history.read(version), arrived))
        known = alerts.read(version - 1).select("update_id", F.col("peak_balance").alias("known_peak"))
        news = found.join(known, "update_id", "left").where("known_peak is null or peak_balance > known_peak")
        alerts.commit(news, version)

    _run(updates.writeStream.foreachBatch(raise_alerts), run, once)
    return run


def stream_balance_drop_alerts(spark: SparkSession, source: str) -> DataFrame:
    """All alerts on fallen balances after streaming the whole change feed."""
    return balance_alerts_table(spark, run_stream_balance_drop_alerts(spark, source)).read()
