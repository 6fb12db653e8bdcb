"""Reports over the account change feed and the partner contact records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import contacts, feed, months
from churnlens.plans.tables import BankTables


def account_state_as_of(
    spark: SparkSession, source: str, as_of: dt.datetime = feed.DEFAULT_AS_OF
) -> DataFrame:
    """Each account's state at ``as_of``, rebuilt from the change feed."""
    return feed.account_state_as_of(BankTables(spark, source).updates, as_of)


def latest_account_state(spark: SparkSession, source: str) -> DataFrame:
    """Each account's latest state from the whole change feed."""
    return feed.latest_account_state(BankTables(spark, source).updates)


def exits_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Customers per month of their first recorded exit."""
    return feed.exits_by_month(BankTables(spark, source).updates)


def late_update_report(spark: SparkSession, source: str) -> DataFrame:
    """Changes loaded more than a day late, per event day."""
    return feed.late_update_report(BankTables(spark, source).updates)


def daily_update_counts(spark: SparkSession, source: str) -> DataFrame:
    """Changes, distinct customers and exit records per event day."""
    return feed.daily_update_counts(BankTables(spark, source).updates)


def distinct_updated_customers_daily_approx(spark: SparkSession, source: str) -> DataFrame:
    """Changes and estimated distinct customers per event day."""
    return feed.distinct_updated_customers_daily_approx(BankTables(spark, source).updates)


def customer_key_join(spark: SparkSession, source: str) -> DataFrame:
    """Customers with the partner contacts filed under their composite key."""
    t = BankTables(spark, source)
    return contacts.customer_key_join(t.customers, t.contacts)


def retention_offer_effect(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate of customers offered retention against the others."""
    t = BankTables(spark, source)
    return contacts.retention_offer_effect(t.joined, t.contacts)


def balance_change_summary(spark: SparkSession, source: str) -> DataFrame:
    """First and last recorded balance of each customer in the change feed."""
    return feed.balance_change_summary(BankTables(spark, source).updates)


def churn_risk_migration(spark: SparkSession, source: str) -> DataFrame:
    """How customers move between the churn risk tiers from month to month."""
    return months.churn_risk_migration(BankTables(spark, source).updates)


def feed_channel_mix(spark: SparkSession, source: str) -> DataFrame:
    """Changes per month and loading channel."""
    return feed.feed_channel_mix(BankTables(spark, source).updates)


def contact_outcome_churn(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate of customers per contact channel and outcome."""
    t = BankTables(spark, source)
    return contacts.contact_outcome_churn(t.joined, t.contacts)


def exits_with_prior_contact(spark: SparkSession, source: str) -> DataFrame:
    """Customers leaving per month and the share contacted in the 30 days before."""
    t = BankTables(spark, source)
    return contacts.exits_with_prior_contact(t.customers, t.updates, t.contacts)
