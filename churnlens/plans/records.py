"""Jobs across all of the bank's tables: erasure of former customers, reconciliation, sales by contact."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import records
from churnlens.plans.jobs import JobResult
from churnlens.sources.storage import work_path, write_snapshot
from churnlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

#: Five years before the feed's last day.
LAST_DAY = dt.date(2020, 6, 30)
#: The tables that hold customers' rows, with the report's column of deleted ones.
CUSTOMER_TABLES = {
    "customerinfo": "customer_rows",
    "bankchurn": "account_rows",
    "account_updates": "update_rows",
    "product_holdings": "holding_rows",
    "crm_contacts": "contact_rows",
}


def run_erase_former_customers(
    spark: SparkSession, source: str, output: str | None = None, last_day: dt.date = LAST_DAY
) -> JobResult:
    """Write all customer tables without the rows of customers who left by ``last_day``, and count what went.

    ``<output>/tables`` is a source folder like the delivered one. After
    writing, the job fails if a row of an erased customer remains or if kept
    and deleted rows don't add up to those delivered. It never touches the
    delivered tables; retire them once it has succeeded.
    """
    root = output.rstrip("/") if output else work_path(spark, "erase_former_customers")
    due = records.customers_to_erase(
        read_table(spark, source, "bankchurn"), read_table(spark, source, "product_holdings"), last_day
    )
    due = write_snapshot(due, f"{root}/due")
    report, metrics = due, {"customers": due.count()}
    for name, column in CUSTOMER_TABLES.items():
        delivered = read_table(spark, source, name)
        owned = delivered.withColumn("_owner", records.record_owner(delivered))
        going = due.select(F.col("customer_id").alias("_owner"))
        kept = write_snapshot(owned.join(going, "_owner", "left_anti").select(*delivered.columns), table_path(f"{root}/tables", name))
        counts = owned.join(going, "_owner", "left_semi").groupBy("_owner").agg(F.count(F.lit(1)).alias(column))
        counts = write_snapshot(counts, f"{root}/deleted/{name}")
        deleted = counts.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
        left_over = kept.withColumn("_owner", records.record_owner(kept)).join(going, "_owner", "left_semi").count()
        if left_over or kept.count() + deleted != delivered.count():
            raise AssertionError(f"{name}: {left_over} rows of erased customers remain, {deleted} were counted as deleted")
        metrics[column] = deleted
        report = report.join(counts.withColumnRenamed("_owner", "customer_id"), "customer_id", "left")
    log.info("erase_former_customers %s: %s", root, metrics)
    return JobResult(report.na.fill(0, list(CUSTOMER_TABLES.values())), root, metrics)


def erase_former_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the tables without customers who left over five years ago; return what was deleted per customer."""
    return run_erase_former_customers(spark, source).table


def run_reconcile_accounts_with_holdings(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Write the customers on whom accounts and product records disagree, and count all by finding.

    ``metrics`` has the customers per finding and, as ``agrees``, those without one.
    """
    checked = records.reconcile_accounts_with_holdings(
        read_table(spark, source, "bankchurn"), read_table(spark, source, "product_holdings")
    )
    path = output.rstrip("/") if output else work_path(spark, "reconcile_accounts_with_holdings")
    written = write_snapshot(checked.withColumn("agrees", F.col("finding").isNull()), path, partition_by=["agrees"])
    counts = {r["finding"] or "agrees": r["count"] for r in written.groupBy("finding").count().collect()}
    log.info("reconcile_accounts_with_holdings %s: %s", path, counts)
    return JobResult(written.where("not agrees").drop("agrees"), path, counts)


def reconcile_accounts_with_holdings(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return the customers on whom accounts and product records disagree."""
    return run_reconcile_accounts_with_holdings(spark, source).table


def product_sales_by_contact(spark: SparkSession, source: str) -> DataFrame:
    """Products opened within 30 days of a contact, per contact channel and outcome."""
    return records.product_sales_by_contact(
        read_table(spark, source, "crm_contacts"), read_table(spark, source, "product_holdings")
    )
