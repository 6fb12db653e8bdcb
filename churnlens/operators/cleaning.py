"""Cleaning the raw customer and account tables.

The raw tables go through three stages: raw as delivered, labelled (the
account table already carries text labels of its flags) and clean. Cleaning
keeps one row per customer, reads the joining date, strips the stray ``?``
from surnames and repairs accounts flagged both exited and active. The
delivered labels are deliberately left as they are; ``refresh_account_labels``
re-derives them for callers who want labels that agree with the flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import flag_label, parse_join_date, strip_junk
from churnlens.functions.segments import LABEL_RULES


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``; repeated deliveries are identical copies.

    This is an aggregation on the key, so the result is hash-partitioned by
    ``customer_id`` and a following join on the key reuses that partitioning.
    """
    return customers.dropDuplicates(["customer_id"])


def clean_customer_frame(customers: DataFrame, where=None) -> DataFrame:
    """Deduplicated customers with the date parsed and ``?`` removed from surnames.

    ``where``, a condition on the cleaned columns, keeps only matching
    customers. It is applied before the deduplication: repeated deliveries of
    a customer are identical copies, so they all pass or all fail, and
    filtering first means only matching rows are shuffled. (Catalyst cannot
    move such a filter below the deduplicating aggregate by itself.)
    """
    cleaned = customers.withColumn("surname", strip_junk("surname")).withColumn(
        "bank_doj", parse_join_date("bank_doj")
    )
    if where is not None:
        cleaned = cleaned.where(where)
    return dedupe_customers(cleaned)


def active_conflict(df: DataFrame):
    return (F.col("exited") == 1) & (F.col("is_active_member") == 1)


def repair_active_flag(accounts: DataFrame) -> DataFrame:
    """Set ``is_active_member`` to 0 where the account is also flagged exited.

    ``exited`` is the trusted flag. Only the flag changes; the text label
    ``active_customer`` keeps its delivered value.
    """
    return accounts.withColumn(
        "is_active_member",
        F.when(active_conflict(accounts), F.lit(0)).otherwise(F.col("is_active_member")),
    )


def derive_labels(accounts: DataFrame) -> DataFrame:
    """Replace the three text labels by the ones their flags give."""
    out = accounts
    for label in LABEL_RULES:
        out = out.withColumn(label, flag_label(label))
    return out


def refresh_account_labels(accounts: DataFrame) -> DataFrame:
    """Repair the activity flag, then re-derive all three labels from the flags."""
    return derive_labels(repair_active_flag(accounts))


def lookup_exit_category(
    accounts: DataFrame, exit_categories: DataFrame, broadcast_limit: int = 10_000
) -> DataFrame:
    """Add ``exit_category``, the lookup's category for the account's ``exited`` value.

    The lookup is grouped by key first. A key that matches an account and has
    several rows fails the job through ``raise_error``, as a scalar lookup
    would, instead of silently multiplying account rows. The grouped lookup is
    broadcast only after its row count is checked against ``broadcast_limit``;
    above it the join is left to the planner.
    """
    lookup = exit_categories.groupBy("exit_id").agg(
        F.first("exit_category").alias("_category"), F.count(F.lit(1)).alias("_rows")
    )
    if lookup.count() <= broadcast_limit:
        lookup = F.broadcast(lookup)
    joined = accounts.join(lookup, accounts["exited"] == lookup["exit_id"], "left")
    category = F.when(
        F.col("_rows") > 1,
        F.raise_error(
            F.concat(F.lit("exit lookup has several rows for exit_id "), F.col("exit_id").cast("string"))
        ).cast("string"),
    ).otherwise(F.col("_category"))
    return joined.select(*[accounts[c] for c in accounts.columns], category.alias("exit_category"))


def rename_card_column(
    accounts: DataFrame, old: str = "has_credit_card", new: str = "has_creditcard"
) -> DataFrame:
    """Rename the card flag column, failing if the source is missing or the target exists.

    ``withColumnRenamed`` silently ignores a missing column, so both
    conditions are checked first.
    """
    if old not in accounts.columns:
        raise ValueError(f"column {old!r} not found; columns are {accounts.columns}")
    if new in accounts.columns:
        raise ValueError(f"column {new!r} already exists")
    return accounts.withColumnRenamed(old, new)
