"""The stages of the bank tables that the reports read, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.cleaning import clean_customer_frame, dedupe_customers, repair_active_flag
from churnlens.sources.tables import read_table


class BankTables:
    """Raw, deduplicated, clean and joined views of the tables in ``source``.

    Nothing is read until a DataFrame is used; Catalyst prunes each report
    down to the columns it needs.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.raw("customerinfo")

    @cached_property
    def raw_accounts(self) -> DataFrame:
        return self.raw("bankchurn")

    @cached_property
    def exit_categories(self) -> DataFrame:
        return self.raw("exitcustomers")

    @cached_property
    def updates(self) -> DataFrame:
        return self.raw("account_updates")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.raw("crm_contacts")

    @cached_property
    def unique_customers(self) -> DataFrame:
        """Customers with repeated deliveries counted once, values as delivered."""
        return dedupe_customers(self.raw_customers)

    @cached_property
    def customers(self) -> DataFrame:
        """Clean customers: one row each, date parsed, ``?`` stripped from surnames."""
        return clean_customer_frame(self.raw_customers)

    def customers_where(self, condition) -> DataFrame:
        """Clean customers matching ``condition``, filtered before deduplication."""
        return clean_customer_frame(self.raw_customers, where=condition)

    def joined_where(self, condition) -> DataFrame:
        """Clean customers matching ``condition`` joined to clean accounts."""
        return self.customers_where(condition).join(self.accounts, "customer_id", "inner")

    @cached_property
    def accounts(self) -> DataFrame:
        """Clean accounts: activity flag repaired, delivered labels kept."""
        return repair_active_flag(self.raw_accounts)

    @cached_property
    def joined(self) -> DataFrame:
        """Clean customers inner-joined to clean accounts on ``customer_id``."""
        return self.customers.join(self.accounts, "customer_id", "inner")
