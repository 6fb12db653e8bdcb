"""Audits, profiles and distribution reports over a folder of the bank's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import parse_join_date
from churnlens.operators import cleaning, quality, quantiles, sampling
from churnlens.operators.cleaning import dedupe_customers
from churnlens.operators.analyses import RETAIN
from churnlens.plans.tables import BankTables

BANK_TABLES = ["customerinfo", "bankchurn", "exitcustomers"]


def audit_surname(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer rows whose surname contains '?', with its first position."""
    return quality.audit_surname(BankTables(spark, source).raw_customers)


def audit_active_flag(spark: SparkSession, source: str) -> DataFrame:
    """Raw accounts flagged both exited and active."""
    return quality.audit_active_flag(BankTables(spark, source).raw_accounts)


def unparseable_join_dates(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose joining date text is present but unreadable.

    Copies of a customer share the date text, so the few unreadable rows
    are kept before deduplication and only they are shuffled.
    """
    raw = BankTables(spark, source).raw_customers
    unreadable = raw.where(F.col("bank_doj").isNotNull() & parse_join_date("bank_doj").isNull())
    return quality.unparseable_join_dates(dedupe_customers(unreadable))


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """NULL counts per column of the raw customer and account tables."""
    t = BankTables(spark, source)
    return quality.missing_value_profile({"customerinfo": t.raw_customers, "bankchurn": t.raw_accounts})


def categorical_profile(spark: SparkSession, source: str) -> DataFrame:
    """Exact distinct counts and categorical columns of the bank tables."""
    t = BankTables(spark, source)
    return quality.categorical_profile({n: t.raw(n) for n in BANK_TABLES})


def categorical_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """Sketch-based distinct counts and categorical columns of the bank tables."""
    t = BankTables(spark, source)
    return quality.categorical_profile_approx({n: t.raw(n) for n in BANK_TABLES})


def duplicate_customer_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers delivered more than once and whether their copies agree."""
    return quality.duplicate_customer_report(BankTables(spark, source).raw_customers)


def orphan_account_report(spark: SparkSession, source: str) -> DataFrame:
    """Customers without accounts and accounts without customers."""
    t = BankTables(spark, source)
    return quality.orphan_account_report(t.raw_customers, t.raw_accounts)


def invalid_account_values(spark: SparkSession, source: str) -> DataFrame:
    """Accounts breaking a value rule, one row per rule."""
    return quality.invalid_account_values(BankTables(spark, source).raw_accounts)


def lookup_exit_category(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with the exit category their flag names in the lookup table."""
    t = BankTables(spark, source)
    return cleaning.lookup_exit_category(t.raw_accounts, t.exit_categories)


def rename_card_column(spark: SparkSession, source: str) -> DataFrame:
    """The account table with its card flag column renamed."""
    return cleaning.rename_card_column(BankTables(spark, source).raw_accounts)


def refresh_account_labels(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with the activity flag repaired and labels re-derived from flags."""
    return cleaning.refresh_account_labels(BankTables(spark, source).raw_accounts)


def _retained(t: BankTables) -> DataFrame:
    return t.accounts.where(F.col("exit_customer") == RETAIN).select("customer_id", "balance")


def retained_balance_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Retained accounts outside the exact interquartile fences of retained balances."""
    out = quantiles.iqr_outliers(_retained(BankTables(spark, source)), "balance", 1.5)
    return out.orderBy(F.desc("balance"), "customer_id")


def retained_balance_outliers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Retained accounts outside fences from approximate quartiles."""
    return quantiles.iqr_outliers_approx(_retained(BankTables(spark, source)), "balance", 1.5)


def balance_percentiles_by_geography(spark: SparkSession, source: str) -> DataFrame:
    """Approximate balance percentiles per region."""
    joined = BankTables(spark, source).joined
    ps = [0.10, 0.25, 0.50, 0.75, 0.90]
    grouped = joined.groupBy("geography").agg(
        F.count("balance").alias("customers"),
        F.percentile_approx("balance", ps, 10_000).alias("_p"),
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return grouped.select(
        "geography",
        "customers",
        *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)],
    )


def stratified_customer_sample(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of customers within every region."""
    joined = BankTables(spark, source).joined.select("customer_id", "geography", "exited")
    return sampling.stratified_sample(joined, "geography", "customer_id", 0.01, seed)
