"""Everything known about a customer in one row, from sources reduced to one row per customer first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import churn_risk_tier, rate
from churnlens.operators.feed import latest_account_state

STATE = ["tenure", "balance", "num_of_products", "exited"]


def customer_360(
    customers: DataFrame, accounts: DataFrame, updates: DataFrame, holdings: DataFrame, contacts: DataFrame
) -> DataFrame:
    """One row per clean customer: person, account state, churn risk, open products and contacts.

    The state is that of the customer's latest change, nulls included, else
    the delivered account's. ``contacts`` have their customer in ``owner``.
    Every source is aggregated by customer before the joins, so no join
    multiplies rows and all of them find their input dealt out by the same key.
    """
    changed = latest_account_state(updates).select("customer_id", F.struct(*STATE).alias("changed"))
    delivered = accounts.select("customer_id", F.struct(*STATE).alias("delivered"))
    products = holdings.where("closed_on is null").groupBy("customer_id").agg(
        F.array_sort(F.collect_set("product")).alias("open_products")
    )
    reached = contacts.where("owner is not null").groupBy(F.col("owner").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("contacts"), F.max("contact_ts").alias("last_contact_ts")
    )
    joined = customers.select("customer_id", "surname", "geography", F.col("bank_doj").alias("joined_on"))
    for source in (changed, delivered, products, reached):
        joined = joined.join(source, "customer_id", "left")
    joined = joined.withColumn("state", F.coalesce("changed", "delivered"))
    return joined.select(
        "customer_id",
        "surname",
        "geography",
        "joined_on",
        *[f"state.{c}" for c in STATE],
        churn_risk_tier("state.tenure", "state.num_of_products").alias("churn_risk"),
        F.coalesce("open_products", F.array().cast("array<string>")).alias("open_products"),
        F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
        "last_contact_ts",
    )


def product_change_churn(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Churn rate of customers whose product count ever fell in the feed against the others.

    The count fell if a higher one was first seen before a lower one was last
    seen. So the feed is reduced to the first and last time of each count per
    customer, which merges in any order and keeps a busy account small.
    """
    when = F.struct("event_ts", "load_ts", "update_id")
    seen = updates.where("num_of_products is not null").groupBy("customer_id", "num_of_products").agg(
        F.min(when).alias("first"), F.max(when).alias("last")
    )
    higher = Window.partitionBy("customer_id").orderBy(F.desc("num_of_products")).rowsBetween(Window.unboundedPreceding, -1)
    fell = seen.withColumn("higher", F.min("first").over(higher)).where("higher < last")
    flagged = accounts.select("customer_id", "exited").join(
        fell.select("customer_id").distinct().withColumn("fell", F.lit(True)), "customer_id", "left"
    )
    return _churn(flagged, F.coalesce("fell", F.lit(False)).alias("product_count_fell"))


def churn_after_contact(accounts: DataFrame, contacts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Churn rate by the whole days from a customer's latest contact before ``cutoff`` until then.

    ``contacts`` have their customer in ``owner``; customers without a contact
    count under NULL.
    """
    latest = contacts.where((F.col("contact_ts") < F.lit(cutoff)) & F.col("owner").isNotNull()).groupBy(
        F.col("owner").alias("customer_id")
    ).agg(F.max("contact_ts").alias("latest"))
    micros = F.unix_micros(F.lit(cutoff)) - F.unix_micros("latest")
    days = F.call_function("div", micros, F.lit(24 * 3600 * 1_000_000)).cast("int")
    joined = accounts.select("customer_id", "exited").join(latest, "customer_id", "left")
    return _churn(joined, days.alias("days_since_contact")).orderBy(F.asc_nulls_last("days_since_contact"))


def _churn(customers: DataFrame, group: Column) -> DataFrame:
    counted = customers.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("exited") == 1).alias("churned_customers")
    )
    return counted.withColumn("churn_rate", rate(F.col("churned_customers"), F.col("total_customers")))
