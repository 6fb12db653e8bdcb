"""Checks and duties across the bank's tables: agreement, erasure, and sales after contacts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import key_owner, rate, utc_date


def reconcile_accounts_with_holdings(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every customer with the first finding on which accounts and product records disagree, NULL if they agree.

    Findings in order: ``no_account``, ``no_holdings``, ``left_but_open``,
    ``stays_without_product``, ``count_differs``. A product held twice counts
    once. The count of customers who left is not compared, as it dates from
    before they did.
    """
    still_open = F.when(F.col("closed_on").isNull(), F.col("product"))
    held = holdings.groupBy("customer_id").agg(F.size(F.collect_set(still_open)).alias("held"))
    known = accounts.select("customer_id", "exited", "num_of_products", F.lit(True).alias("known"))
    joined = known.join(held, "customer_id", "full_outer").withColumn("open_products", F.coalesce("held", F.lit(0)))
    left, products = F.col("exited") == 1, F.col("open_products")
    stays = F.col("exited") == 0
    finding = (
        F.when(F.col("known").isNull(), "no_account")
        .when(F.col("held").isNull(), "no_holdings")
        .when(left & (products > 0), "left_but_open")
        .when(stays & (products == 0), "stays_without_product")
        .when(stays & ~F.col("num_of_products").eqNullSafe(products), "count_differs")
    )
    return joined.select("customer_id", finding.alias("finding"), "exited", "num_of_products", "open_products")


def customers_to_erase(accounts: DataFrame, holdings: DataFrame, last_day: dt.date) -> DataFrame:
    """Customers who left for good on ``last_day`` or before: ``customer_id`` and ``left_on``.

    They have exited and held products, all of which are closed.
    """
    closed = holdings.groupBy("customer_id").agg(
        F.max("closed_on").alias("left_on"), F.count_if(F.col("closed_on").isNull()).alias("still_open")
    )
    gone = closed.where((F.col("still_open") == 0) & (F.col("left_on") <= F.lit(last_day)))
    return accounts.where("exited = 1").select("customer_id").join(gone, "customer_id").select("customer_id", "left_on")


def record_owner(table: DataFrame) -> Column:
    """The customer to whom a row of any bank table belongs, NULL for nobody."""
    return F.col("customer_id") if "customer_id" in table.columns else key_owner("customer_key")


def product_sales_by_contact(contacts: DataFrame, holdings: DataFrame, days: int = 30) -> DataFrame:
    """Contacts, those that sold a product, and their sales, per contact channel and outcome.

    A product opened within ``days`` days after a contact is credited to the
    customer's latest contact until that day. Contacts and openings are
    reduced to one row per customer and day; a running maximum over the days
    then brings each opening its contact, without pairing the two.
    """
    contact = F.struct("contact_ts", "contact_id", "channel", "outcome")
    reached = contacts.withColumn("customer_id", key_owner("customer_key")).where("customer_id is not null")
    reached = reached.groupBy("customer_id", utc_date("contact_ts").alias("day")).agg(F.max(contact).alias("contact"))
    opened = holdings.select("holding_id", "customer_id", F.col("opened_on").alias("day")).distinct()
    opened = opened.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("sales"))

    timeline = reached.unionByName(opened, allowMissingColumns=True)
    until = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    credited = timeline.withColumn("contact", F.max("contact").over(until)).where(
        F.col("sales").isNotNull() & (F.date_add(utc_date("contact.contact_ts"), days) >= F.col("day"))
    )
    sellers = credited.groupBy("contact").agg(F.sum("sales").alias("sales"))
    kinds = ["channel", "outcome"]
    sold = sellers.select("contact.channel", "contact.outcome", F.lit(0).alias("contacts"), F.lit(1).alias("selling_contacts"), "sales")
    made = contacts.groupBy(*kinds).agg(F.count(F.lit(1)).alias("contacts")).select(*kinds, "contacts", F.lit(0).alias("selling_contacts"), F.lit(0).alias("sales"))
    summed = made.union(sold).groupBy(*kinds).agg(*[F.sum(c).alias(c) for c in ("contacts", "selling_contacts", "sales")])
    return summed.withColumn("sale_rate", rate(F.col("selling_contacts"), F.col("contacts")))
