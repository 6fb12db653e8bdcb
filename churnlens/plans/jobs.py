"""Jobs that publish tables: cleaning, the feed merge, validation and exports.

Each job writes to a new folder (under ``output`` when given, else under the
session's shared checkpoint folder), reads the result back and returns a
``JobResult`` with the table, where it lives and the figures it reports. The
figures are gathered with ``Observation`` while the table is written, so
reporting costs no extra pass over the data. Each ``(spark, source)``
function returns just the published table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import parse_join_date, strip_junk
from churnlens.operators import analyses, cleaning, feed, quality
from churnlens.operators.cleaning import active_conflict, dedupe_customers
from churnlens.plans.risk import customer_risk_sheet_frame
from churnlens.plans.tables import BankTables
from churnlens.sources.storage import VersionedTable, work_path, write_bucketed, write_snapshot
from churnlens.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    table: DataFrame
    path: str
    metrics: dict = field(default_factory=dict)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output.rstrip("/") if output else work_path(spark, name)


def _unless(bad, message: str, value):
    """``value``, but a row that is ``bad`` fails the job, so that none of the table is published."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def run_clean_customers(
    spark: SparkSession, source: str, output: str | None = None, partition_by_year: bool = False
) -> JobResult:
    """Deduplicate customers, read the joining date, strip '?' and publish the table.

    Reports how many present joining dates could not be read. A surname that
    still contains '?' after cleaning fails the job before anything is published. With ``partition_by_year``
    the table is written in one folder per joining year (an extra
    ``joining_year`` column), so cohort queries that filter on the year read
    only that year's files.
    """
    raw = read_table(spark, source, "customerinfo")
    unique = dedupe_customers(raw)
    parsed = parse_join_date("bank_doj")
    surname = strip_junk("surname")
    clean = unique.select(
        "customer_id",
        _unless(F.contains(surname, F.lit("?")), "a surname still contains '?'", surname).alias("surname"),
        "age",
        "gender",
        "estimated_salary",
        "geography",
        parsed.alias("bank_doj"),
        (F.col("bank_doj").isNotNull() & parsed.isNull()).alias("_unreadable"),
    )
    obs = Observation("clean_customers")
    observed = clean.observe(
        obs,
        F.count(F.lit(1)).alias("customers"),
        F.count_if("_unreadable").alias("unreadable_join_dates"),
    )
    path = _out(spark, output, "clean_customers")
    published = observed.drop("_unreadable")
    if partition_by_year:
        published = published.withColumn("joining_year", F.year("bank_doj"))
    table = write_snapshot(published, path, partition_by=["joining_year"] if partition_by_year else None)
    metrics = obs.get
    log.info("clean_customers %s: %s", path, metrics)
    return JobResult(table, path, metrics)


def run_clean_accounts(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Repair accounts flagged both exited and active, and publish the table.

    Reports the repaired rows. A conflict that remains fails the job before
    anything is published. Labels keep their delivered values.
    """
    raw = read_table(spark, source, "bankchurn")
    flagged = raw.withColumn("_repaired", active_conflict(raw))
    repaired = cleaning.repair_active_flag(flagged)
    active = _unless(active_conflict(repaired), "an account is still exited and active", F.col("is_active_member"))
    repaired = repaired.withColumn("is_active_member", active)
    obs = Observation("clean_accounts")
    observed = repaired.observe(
        obs,
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("_repaired").alias("repaired_rows"),
    )
    path = _out(spark, output, "clean_accounts")
    table = write_snapshot(observed.drop("_repaired"), path)
    metrics = obs.get
    log.info("clean_accounts %s: %s", path, metrics)
    return JobResult(table, path, metrics)


def run_bucketed_clean_tables(
    spark: SparkSession,
    source: str,
    prefix: str = "bank",
    output: str | None = None,
    buckets: int = 64,
) -> dict[str, DataFrame]:
    """Publish clean customers and accounts as catalog tables bucketed by customer.

    ``<prefix>_customers`` and ``<prefix>_accounts`` share the bucket count,
    so every later join of the two on ``customer_id`` reads matching buckets
    side by side instead of shuffling both tables. Choose ``buckets`` so one
    bucket of the larger table is a few hundred megabytes.
    """
    root = _out(spark, output, "bucketed")
    t = BankTables(spark, source)
    return {
        "customers": write_bucketed(t.customers, f"{prefix}_customers", f"{root}/customers", "customer_id", buckets),
        "accounts": write_bucketed(t.accounts, f"{prefix}_accounts", f"{root}/accounts", "customer_id", buckets),
    }


def run_apply_account_updates(
    spark: SparkSession, source: str, table_root: str | None = None
) -> JobResult:
    """Merge the change feed into the versioned account table.

    The account table lives at ``table_root`` as numbered versions; when it
    has none yet, the delivered ``bankchurn`` table is the base (version 0,
    read in place, never copied). The merge writes the next version and
    leaves the previous one readable. A run that stops
    before committing leaves no version behind, and running again writes the
    same version, so a change is never applied twice; merging the same feed
    into its own result changes nothing. Feeds may be merged in any order. A
    table whose card flag was renamed keeps that name.
    """
    root = _out(spark, table_root, "accounts")
    table = VersionedTable(spark, root)
    versions = table.versions()
    if versions:
        current = table.read(versions[-1])
    else:
        current = read_table(spark, source, "bankchurn")
    renamed = "has_creditcard" in current.columns
    current = current.withColumnRenamed("has_creditcard", "has_credit_card")
    merged = feed.apply_account_updates(current, read_table(spark, source, "account_updates"))
    if renamed:
        merged = cleaning.rename_card_column(merged)
    new_version = (versions[-1] if versions else 0) + 1
    table.commit(merged, new_version)
    result = table.read(new_version).drop("last_load_ts", "last_update_id")
    return JobResult(result, table.path(new_version), {"version": new_version})


def run_validate_account_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> JobResult:
    """Check every distinct change record; publish the validated feed and a quarantine.

    One write of all checked records, partitioned by acceptance, serves both
    the validated feed (``accepted=true``) and the quarantine
    (``accepted=false``); the counts per reason come from the written table.
    """
    t = BankTables(spark, source)
    checked = feed.validate_account_updates(t.updates, t.raw_accounts).withColumn(
        "accepted", F.col("reason").isNull()
    )
    path = _out(spark, output, "validated_updates")
    written = write_snapshot(checked, path, partition_by=["accepted"])
    counts = {
        (r["reason"] or "accepted"): r["n"]
        for r in written.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    log.info("validate_account_updates %s: %s", path, counts)
    return JobResult(written, path, counts)


def validated_feed(result: JobResult) -> DataFrame:
    return result.table.where(F.col("accepted")).drop("accepted")


def quarantined_updates(result: JobResult) -> DataFrame:
    return result.table.where(~F.col("accepted")).drop("accepted")


def run_invalid_account_values(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """List accounts breaking a value rule and publish them as a quarantine table."""
    bad = quality.invalid_account_values(read_table(spark, source, "bankchurn"))
    path = _out(spark, output, "account_quarantine")
    return JobResult(write_snapshot(bad, path), path)


def run_rename_card_column(spark: SparkSession, source: str, table_root: str | None = None) -> JobResult:
    """Store the account table with the card flag renamed as its next version.

    The delivered table is the base version when the versioned table is new.
    """
    root = _out(spark, table_root, "accounts_renamed")
    table = VersionedTable(spark, root)
    versions = table.versions()
    current = table.read(versions[-1]) if versions else read_table(spark, source, "bankchurn")
    new_version = (versions[-1] if versions else 0) + 1
    table.commit(cleaning.rename_card_column(current), new_version)
    return JobResult(table.read(new_version), table.path(new_version), {"version": new_version})


SHEET_ROWS_PER_FILE = 1_000_000


def run_customer_risk_sheet(spark: SparkSession, source: str, output: str | None = None) -> JobResult:
    """Write the risk sheet partitioned by risk tier, in Parquet files of bounded size.

    Each tier is its own folder, so the at-risk sheet reads only the ``High``
    partition, and no file holds more than a million rows.
    """
    sheet = customer_risk_sheet_frame(BankTables(spark, source))
    path = _out(spark, output, "customer_risk_sheet")
    table = write_snapshot(
        sheet, path, partition_by=["churn_risk"], max_records_per_file=SHEET_ROWS_PER_FILE
    )
    return JobResult(table.select(*sheet.columns), path)


# Reports the suite publishes, with the clean inputs each one reads.
SUITE_REPORTS = {
    "balance_by_geography": ("joined",),
    "top_earners": ("customers",),
    "cardholder_avg_products": ("accounts",),
    "churn_count_by_gender": ("joined",),
    "credit_score_by_exit": ("accounts",),
    "credit_score_gap": ("accounts",),
    "top_salary_gender": ("joined",),
    "exit_rate_by_credit_band": ("accounts",),
    "top_exit_rate_band": ("accounts",),
    "top_active_geography": ("joined",),
    "card_status_crosstab": ("accounts",),
    "exited_modal_products": ("accounts",),
    "joiners_by_year": ("customers",),
    "joiners_by_month": ("customers",),
    "exited_balance_by_products": ("accounts",),
    "retained_by_balance": ("accounts",),
    "gender_income_rank": ("customers",),
    "exited_tenure_by_age": ("joined",),
    "salary_balance_corr": ("joined",),
    "salary_balance_corr_exited": ("joined",),
    "salary_balance_corr_retained": ("joined",),
    "salary_score_corr": ("joined",),
    "credit_band_churn_rank": ("accounts",),
    "cardholders_by_age": ("joined",),
    "age_bands_below_avg_cards": ("joined",),
    "geography_churn_rank": ("joined",),
    "surname_suffix_search": ("joined",),
    "product_card_affinity": ("accounts",),
    "geography_market_trends": ("joined",),
    "geography_risk_profile": ("joined",),
    "geography_tenure_value": ("joined",),
    "segment_by_geography": ("customers",),
    "segment_by_age": ("customers",),
    "segment_by_products": ("accounts",),
    "churn_risk": ("accounts",),
    "churn_rate_by_cohort": ("joined",),
    "churn_rate_overall": ("accounts",),
    "salary_balance_corr_by_geography": ("joined",),
    "card_retention_impact": ("accounts",),
    "cohort_churn_by_geography": ("joined",),
    "segment_churn_rollup": ("joined",),
    "tenure_retention_curve": ("accounts",),
    "latest_cohort_churn_rate": ("customers", "joined"),
    "lookup_exit_category": ("accounts", "exit_categories"),
    "audit_surname": ("raw_customers",),
    "audit_active_flag": ("raw_accounts",),
}


def run_churn_report_suite(
    spark: SparkSession, source: str, output: str | None = None, parallel_reports: int = 4
) -> JobResult:
    """Clean both raw tables, then write every churn and segmentation report.

    The reports read the published clean snapshots rather than re-deriving
    them from the raw tables, which also cuts their lineage. The
    customer-account join is written once as its own snapshot, so the twenty
    reports over joined rows scan it instead of each shuffling both tables.
    Up to ``parallel_reports`` reports are written at once as concurrent
    Spark jobs. Each report is
    written to ``<output>/reports/<name>``. The returned table lists the
    reports with their row counts and locations (one row per report).
    """
    root = _out(spark, output, "churn_report_suite")
    customers = run_clean_customers(spark, source, f"{root}/clean/customers")
    accounts = run_clean_accounts(spark, source, f"{root}/clean/accounts")
    joined = write_snapshot(
        customers.table.join(accounts.table, "customer_id", "inner"), f"{root}/clean/joined"
    )
    bank = BankTables(spark, source)
    inputs = {
        "customers": customers.table,
        "accounts": accounts.table,
        "joined": joined,
        "exit_categories": bank.exit_categories,
        "raw_customers": bank.raw_customers,
        "raw_accounts": bank.raw_accounts,
    }

    def publish(item):
        name, kinds = item
        home = next(m for m in (analyses, cleaning, quality) if hasattr(m, name))
        report = getattr(home, name)(*[inputs[k] for k in kinds])
        path = f"{root}/reports/{name}"
        obs = Observation(name)
        report.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return name, int(obs.get["rows"]), path

    # independent reports run as concurrent Spark jobs sharing the executors
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        written = list(pool.map(publish, SUITE_REPORTS.items()))
    summary = spark.createDataFrame(written, "report string, row_count bigint, path string")
    return JobResult(summary, root, {"reports": len(written), **customers.metrics, **accounts.metrics})


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the clean customer table and return it."""
    return run_clean_customers(spark, source).table


def clean_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Publish the clean account table and return it."""
    return run_clean_accounts(spark, source).table


def apply_account_updates(spark: SparkSession, source: str) -> DataFrame:
    """Merge the change feed into a new version of the account table and return it."""
    return run_apply_account_updates(spark, source).table


def validate_account_updates(spark: SparkSession, source: str) -> DataFrame:
    """Check every distinct change; return each with the first rule it fails."""
    return run_validate_account_updates(spark, source).table.select(
        "update_id", "customer_id", "event_ts", "reason"
    )


def invalid_account_values(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return the accounts that break a value rule, one row per rule."""
    return run_invalid_account_values(spark, source).table


def rename_card_column(spark: SparkSession, source: str) -> DataFrame:
    """Store and return the account table with the card flag renamed."""
    return run_rename_card_column(spark, source).table


def customer_risk_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return the customer risk sheet."""
    return run_customer_risk_sheet(spark, source).table


def churn_report_suite(spark: SparkSession, source: str) -> DataFrame:
    """Run the whole analysis end to end; return the list of written reports."""
    return run_churn_report_suite(spark, source).table
