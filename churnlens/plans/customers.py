"""Reports and jobs that follow single customers: their history, products and contacts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from churnlens.functions import key_owner
from churnlens.operators import contacts, history, holdings, months, portraits
from churnlens.plans.jobs import JobResult
from churnlens.plans.tables import BankTables
from churnlens.sources.layers import LayeredTable
from churnlens.sources.storage import commit_parts, work_path, write_snapshot
from churnlens.sources.tables import ACCOUNT_UPDATES, read_table

log = logging.getLogger(__name__)

END_OF_FEED = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
#: The months of the feed that have three months of it on both sides.
PANEL_MONTHS = (dt.date(2024, 4, 1), dt.date(2025, 4, 1))
TIMELINE_SCHEMA = StructType(
    [ACCOUNT_UPDATES[c] for c in history.TIMELINE]
    + [StructField("starts", BooleanType()), StructField("valid_to", TimestampType())]
)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output.rstrip("/") if output else work_path(spark, name)


def history_table(spark: SparkSession, root: str) -> LayeredTable:
    """The stored account timelines under ``root``."""
    return LayeredTable(spark, root, history.KEY, TIMELINE_SCHEMA)


def run_account_history(spark: SparkSession, source: str, table_root: str | None = None) -> JobResult:
    """Fit the changes in ``source`` into the account history stored at ``table_root``.

    Only customers with a delivered change are looked at again, and only rows
    that came out differently are written: new ones, and older ones whose
    period a late change cut short or brought about. Deliveries may come in
    any order and more than once.
    """
    table = history_table(spark, _out(spark, table_root, "account_history"))
    delivered = read_table(spark, source, "account_updates").select(*history.TIMELINE)
    known = table.read().join(delivered.select("customer_id").distinct(), "customer_id", "left_semi")
    known = known.select(*TIMELINE_SCHEMA.names)
    timeline = history.counting_changes(delivered.union(known.select(*history.TIMELINE)))
    stretches = write_snapshot(history.in_stretches(timeline), work_path(spark, "account_timelines"))
    rows = history.with_periods(stretches)
    version = table.commit(rows.subtract(known) if table.versions() else rows)
    return JobResult(history.history_periods(table.read()), table.changes.path(version), {"version": version})


def account_history(spark: SparkSession, source: str) -> DataFrame:
    """Every state that an account was in, with the period in which it held."""
    return run_account_history(spark, source).table


def run_customer_360(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Write the bank's one table of everything known about each customer."""
    t = BankTables(spark, source)
    reached = t.contacts.select(key_owner("customer_key").alias("owner"), "contact_ts")
    table = portraits.customer_360(t.customers, t.raw_accounts, t.updates, t.raw("product_holdings"), reached)
    path = _out(spark, output, "customer_360")
    return JobResult(write_snapshot(table, path), path)


def customer_360(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return person, account state, risk, products and contacts of each customer."""
    return run_customer_360(spark, source).table


def customer_movement_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Customers at the start and end of each month, lost and gained ones, and the churn rate."""
    return holdings.customer_movement_by_month(read_table(spark, source, "product_holdings"))


def product_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Products that customers use at the same time, against what chance would give."""
    return holdings.product_affinity(read_table(spark, source, "product_holdings"))


def run_cross_sell_offers(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Write the list of the product to offer each customer next."""
    path = _out(spark, output, "cross_sell_offers")
    return JobResult(write_snapshot(holdings.cross_sell_offers(read_table(spark, source, "product_holdings")), path), path)


def cross_sell_offers(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return the product to offer each customer next, and why."""
    return run_cross_sell_offers(spark, source).table


def run_repair_contact_keys(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Write all contacts with their repaired keys, those beyond repair apart, and count them by status.

    One write, partitioned by ``usable``, serves both: the contacts that join
    again (``usable=true``) and the quarantine (``usable=false``).
    """
    t = BankTables(spark, source)
    repaired = contacts.repair_contact_keys(t.unique_customers, t.contacts)
    path = _out(spark, output, "repaired_contacts")
    written = write_snapshot(repaired.withColumn("usable", F.col("repaired_key").isNotNull()), path, partition_by=["usable"])
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}
    log.info("repair_contact_keys %s: %s", path, counts)
    return JobResult(written, path, counts)


def repair_contact_keys(spark: SparkSession, source: str) -> DataFrame:
    """Repair and publish the contacts' customer keys; return each with what became of it."""
    return run_repair_contact_keys(spark, source).table.select("contact_id", "customer_key", "repaired_key", "status")


def product_change_churn(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate of customers whose number of products fell against the others."""
    t = BankTables(spark, source)
    return portraits.product_change_churn(t.raw_accounts, t.updates)


def churn_after_contact(spark: SparkSession, source: str, cutoff: dt.datetime = END_OF_FEED) -> DataFrame:
    """Churn rate by days between a customer's last contact and the end of the feed."""
    t = BankTables(spark, source)
    reached = t.contacts.select(key_owner("customer_key").alias("owner"), "contact_ts")
    return portraits.churn_after_contact(t.raw_accounts, reached, cutoff)


def run_early_warning_panel(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first: dt.date = PANEL_MONTHS[0],
    last: dt.date = PANEL_MONTHS[1],
) -> JobResult:
    """Write the early warning panel's months from ``first`` to ``last``, each as a table of its own.

    ``output`` may hold a panel already: the months written now are added or
    take the place of their earlier versions, the others stay as they are.
    ``table`` has the months of this run, ``metrics`` their versions.
    """
    root = _out(spark, output, "early_warning_panel")
    t = BankTables(spark, source)
    reached = t.contacts.select(key_owner("customer_key").alias("owner"), "contact_ts", "outcome")
    panel = months.early_warning_panel(t.raw("product_holdings"), t.updates, reached, first, last)
    span = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    paths, versions = commit_parts(panel, root, "month", [str(dt.date(n // 12, n % 12 + 1, 1)) for n in span])
    written = spark.read.schema(panel.schema).option("basePath", root).parquet(*paths)
    return JobResult(written.select(*panel.columns), root, versions)


def early_warning_panel(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return what was known of each customer at each month's start, and who was gone three months later."""
    return run_early_warning_panel(spark, source).table
