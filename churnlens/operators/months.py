"""What the bank knew about its customers at the start of each month.

A customer's state holds until the next change. So the changes of a month are
first reduced to the one that counts, which also takes the weight out of busy
accounts, and only these few rows per customer are carried on from month to
month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import churn_risk_tier, utc_date
from churnlens.functions.stats import rate

#: How many months a panel row looks back for signs and ahead for the outcome.
REACH = 3


def first_of_month(day: Column, later: int = 0) -> Column:
    """The first day of the month ``later`` months after that of ``day``."""
    return F.add_months(F.trunc(day, "month"), later)


def months_between(first: Column, last: Column) -> Column:
    """The first days of all months from ``first`` to ``last``."""
    return F.sequence(first, last, F.expr("interval 1 month"))


def values_by_month(updates: DataFrame, value: Column, since: Column) -> DataFrame:
    """``value`` of each customer's winning change, in one row for every ``month`` from which another may win.

    ``since`` is the first month at whose start a change is known. The winner
    has the greatest ``event_ts``, then ``load_ts``, then ``update_id`` among
    the known ones. Its value holds until the customer's next row.
    """
    change = F.struct("event_ts", "load_ts", "update_id", value.alias("value"))
    customer = Window.partitionBy("customer_id").orderBy("month")
    known = updates.groupBy("customer_id", since.alias("month")).agg(F.max(change).alias("change"))
    return known.select("customer_id", "month", F.max("change").over(customer)["value"].alias("value"))


def in_each_month(states: DataFrame, last: Column) -> DataFrame:
    """Repeat each row for all months from its ``month`` to ``last``, or to the one before ``next_month``."""
    until = F.least(F.add_months("next_month", -1), last)
    return states.where(F.col("month") <= last).withColumn("month", F.explode(months_between(F.col("month"), until)))


def churn_risk_migration(updates: DataFrame) -> DataFrame:
    """Customers per month, risk tier at its start and tier at the next month's start.

    Customers who left are in the tier ``Exited``. Each customer known at a
    month's start counts once in it, changed or not. ``share`` is out of the
    month's customers who started in the same tier.
    """
    tier = F.when(F.col("exited") == 1, "Exited").otherwise(churn_risk_tier("tenure", "num_of_products"))
    happened = utc_date("event_ts")
    last = updates.agg(first_of_month(F.max(happened))).first()[0]
    customer = Window.partitionBy("customer_id").orderBy("month")
    tiers = values_by_month(updates, tier, first_of_month(happened, 1)).withColumns(
        {"next_month": F.lead("month").over(customer), "next_value": F.lead("value").over(customer)}
    )
    changes = F.add_months("month", 1) == F.col("next_month")
    next_tier = F.when(changes, F.col("next_value")).otherwise(F.col("value"))
    moves = in_each_month(tiers, F.lit(last).cast("date")).groupBy(
        "month", F.col("value").alias("from_tier"), next_tier.alias("to_tier")
    )
    start = Window.partitionBy("month", "from_tier")
    return moves.agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "share", rate(F.col("customers"), F.sum("customers").over(start))
    ).orderBy("month", "from_tier", "to_tier")


def changes_by_month(periods: DataFrame, keys: list[str], first: Column, last: Column) -> DataFrame:
    """How much the counts in ``periods`` change from one month to the next, per ``keys`` and ``month``.

    A period counts from the month ``since`` up to, not including, ``until``,
    or without end if that is null. What began before ``first`` counts as new
    in it. A busy customer has at most one row per month, however many periods.
    """
    counts = [c for c in periods.columns if c not in (*keys, "since", "until")]
    counting = F.col("until").isNull() | (F.col("until") > F.greatest("since", first))
    begin = F.struct(F.greatest("since", first).alias("month"), *counts)
    end = F.struct(F.col("until").alias("month"), *[(-F.col(c)).alias(c) for c in counts])
    changes = periods.where(F.col("since").isNotNull() & counting).select(*keys, F.inline(F.array(begin, end)))
    return changes.where(F.col("month") <= last).groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in counts])


def products_by_month(holdings: DataFrame, first: Column, last: Column) -> DataFrame:
    """Changes from month to month in the customers' ``open_products`` and ``closed_holdings``.

    ``staying`` is the change in the holdings that last on the first day
    ``REACH`` months later.
    """
    held = holdings.select("holding_id", "customer_id", "product", "opened_on", "closed_on").distinct()
    # The first months that start with the holding, without it, and after the month in which it was closed.
    opened, ended = [first_of_month(F.date_sub(day, 1), 1) for day in ("opened_on", "closed_on")]
    after = first_of_month(F.col("closed_on"), 1)

    def period(since: Column, until: Column, counted: str) -> Column:
        counts = [F.lit(int(c == counted)).alias(c) for c in ("lasting", "staying", "closed_holdings")]
        return F.struct(since.alias("since"), until.alias("until"), *counts)

    periods = F.array(
        period(opened, ended, "lasting"),
        period(F.add_months(opened, -REACH), F.add_months(ended, -REACH), "staying"),
        period(after, F.add_months(after, REACH), "closed_holdings"),
    )
    changes = changes_by_month(held.select("customer_id", "product", F.inline(periods)), ["customer_id", "product"], first, last)
    lasting = F.sum("lasting").over(Window.partitionBy("customer_id", "product").orderBy("month"))
    # A product is open as long as any of its holdings lasts.
    opens = (lasting > 0).cast("int") - (lasting - F.col("lasting") > 0).cast("int")
    return changes.select(
        "customer_id", "month", F.when(F.col("product").isNotNull(), opens).alias("open_products"), "staying", "closed_holdings"
    )


def early_warning_panel(
    holdings: DataFrame, updates: DataFrame, contacts: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """One row per month from ``first`` to ``last`` and customer with a product on its first day.

    All columns but ``gone`` hold only what was known by then, so they can
    train a model that predicts ``gone``: whether the customer has no product
    left three months later. ``contacts`` has ``owner``, ``contact_ts`` and
    ``outcome``.
    """
    start, end = F.lit(first), F.lit(last)
    products = products_by_month(holdings, start, end)

    after = first_of_month(utc_date("contact_ts"), 1)
    talks = contacts.where("owner is not null").select(
        F.col("owner").alias("customer_id"),
        after.alias("since"),
        F.add_months(after, REACH).alias("until"),
        F.lit(1).alias("contacts"),
        F.when(F.col("outcome") == "complaint", 1).otherwise(0).alias("complaints"),
    )
    talks = changes_by_month(talks, ["customer_id"], start, end)

    known = F.greatest(start, first_of_month(F.greatest(utc_date("event_ts"), utc_date("load_ts")), 1))
    balances = values_by_month(updates.where(F.col("customer_id").isNotNull() & (known <= end)), F.col("balance"), known)
    balances = balances.select("customer_id", "month", F.col("month").alias("valued"), F.col("value").alias("balance"))

    # Few rows per customer are put in order; they become one per month only at the end.
    changes = products.unionByName(talks, allowMissingColumns=True).unionByName(balances, allowMissingColumns=True)
    customer = Window.partitionBy("customer_id").orderBy("month")
    counts = {c: F.coalesce(F.sum(c).over(customer), F.lit(0)) for c in ("open_products", "closed_holdings", "contacts", "complaints", "staying")}
    states = changes.select(
        "customer_id",
        "month",
        F.lead("month").over(customer).alias("next_month"),
        F.max_by("balance", "valued").over(customer).alias("balance"),
        *[count.alias(c) for c, count in counts.items()],
    ).where("open_products > 0 and (next_month is null or next_month > month)")
    return in_each_month(states, end).select(
        "month",
        "customer_id",
        F.col("open_products").cast("int").alias("open_products"),
        "closed_holdings",
        "contacts",
        "complaints",
        "balance",
        (F.col("staying") == 0).alias("gone"),
    )
