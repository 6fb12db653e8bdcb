"""Linking customers to the partner system's contact records.

The partner system keys contacts by ``<customer_id>_<surname>`` with the
cleaned surname. Keys compare exactly: nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import customer_key, key_owner, rate, strip_junk

RETENTION_OFFER = "retention_offer"


def with_customer_key(customers: DataFrame) -> DataFrame:
    return customers.withColumn("customer_key", customer_key("customer_id", "surname"))


def customer_key_join(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each customer with every contact filed under its key, or one row of NULLs.

    Written as an inner join plus the customers that match no contact, not
    as a left outer join: adaptive execution can split a hot key's partition
    on either side of an inner join but only on the left side of a left
    join, and one key may hold a large share of the contacts. The customers
    without contacts come from an anti join against the distinct contact
    keys, which are reduced before they are shuffled. Contacts matching no
    customer, and NULL keys, fall away.
    """
    keyed = with_customer_key(customers).select("customer_id", "customer_key")
    c = contacts.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "contact_id", "contact_ts", "channel", "outcome"
    )
    matched = keyed.join(c, "customer_key", "inner")
    contact_keys = c.select("customer_key").distinct()
    unmatched = keyed.join(contact_keys, "customer_key", "left_anti").select(
        "customer_key",
        "customer_id",
        F.lit(None).cast("bigint").alias("contact_id"),
        F.lit(None).cast("timestamp").alias("contact_ts"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("outcome"),
    )
    return matched.unionByName(unmatched).select(
        "customer_id", "customer_key", "contact_id", "contact_ts", "channel", "outcome"
    )


def retention_offer_effect(joined: DataFrame, contacts: DataFrame) -> DataFrame:
    """Churn rate of customers who got a retention offer against those who did not.

    The offered keys are deduplicated before the join, so a customer with many
    offers still counts once and the join cannot multiply customer rows.
    """
    offered_keys = (
        contacts.where(F.col("outcome") == RETENTION_OFFER)
        .select("customer_key")
        .where(F.col("customer_key").isNotNull())
        .distinct()
        .withColumn("_offered", F.lit(True))
    )
    flagged = with_customer_key(joined).join(offered_keys, "customer_key", "left")
    return (
        flagged.groupBy(F.col("_offered").isNotNull().alias("offered"))
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("exited") == 1).alias("churned_customers"),
        )
        .withColumn("churn_rate", rate(F.col("churned_customers"), F.col("total_customers")))
    )


def contact_outcome_churn(joined: DataFrame, contacts: DataFrame) -> DataFrame:
    """Churn rate of the customers reached through each contact channel and outcome.

    Contacts are reduced to distinct (key, channel, outcome) before the join,
    so a customer contacted many times the same way counts once per cell.
    """
    cells = contacts.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "channel", "outcome"
    ).distinct()
    reached = with_customer_key(joined).select("customer_key", "exited").join(cells, "customer_key")
    return (
        reached.groupBy("channel", "outcome")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("exited") == 1).alias("churned_customers"),
        )
        .withColumn("churn_rate", rate(F.col("churned_customers"), F.col("customers")))
    )


def exits_with_prior_contact(
    customers: DataFrame, updates: DataFrame, contacts: DataFrame, days: int = 30
) -> DataFrame:
    """Per month of first exit: customers who left, and how many were contacted shortly before.

    A customer's first exit is the earliest change with ``exited = 1`` in the
    feed (a partial ``min`` per customer, so a hot account never lands whole
    in one task). A contact counts when its time lies within ``days`` days
    before the exit, exit instant included. Contacts are reduced to their
    key and time before the join; the joins are inner equi-joins, which
    adaptive execution can split on a hot key.
    """
    from churnlens.functions import utc_month, utc_year

    first_exit = (
        updates.where(F.col("exited") == 1).groupBy("customer_id").agg(F.min("event_ts").alias("exit_ts"))
    )
    # customers who left, with their key: contacts are joined to these only
    exited_keys = with_customer_key(customers).select("customer_id", "customer_key").join(
        first_exit, "customer_id"
    )
    reached = (
        contacts.where(F.col("customer_key").isNotNull())
        .select("customer_key", "contact_ts")
        .join(exited_keys, "customer_key")
        .where(
            (F.col("contact_ts") <= F.col("exit_ts"))
            & (F.col("contact_ts") >= F.col("exit_ts") - F.make_dt_interval(F.lit(days)))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_contacted", F.lit(True))
    )
    return (
        first_exit.join(reached, "customer_id", "left")
        .groupBy(utc_year("exit_ts").alias("exit_year"), utc_month("exit_ts").alias("exit_month"))
        .agg(
            F.count(F.lit(1)).alias("exited_customers"),
            F.count_if(F.col("_contacted").isNotNull()).alias("contacted_before_exit"),
        )
        .withColumn("contacted_share", rate(F.col("contacted_before_exit"), F.col("exited_customers")))
        .orderBy("exit_year", "exit_month")
    )


def repair_contact_keys(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """``contacts`` with ``repaired_key`` and ``status``, the first that applies.

    ``missing``: no key; ``unknown_customer``: the part before the first ``_``
    is no customer's id; ``valid``: the key is right; ``repaired``: the name
    is right but for stray ``?``, spaces around it and case; else
    ``name_differs``. Accents matter. ``customers`` have one row each, with
    the surname as delivered. A key that was repaired is ``valid`` next time.
    """
    right = customers.select(
        F.col("customer_id").alias("_owner"),
        F.lit(True).alias("_known"),
        strip_junk("surname").alias("_surname"),
        customer_key("customer_id", strip_junk("surname")).alias("_right_key"),
    )
    joined = contacts.withColumn("_owner", key_owner("customer_key")).join(right, "_owner", "left")
    key = F.col("customer_key")
    name = F.substring(key, F.instr(key, "_") + 1, F.length(key))

    def plain(text):
        return F.lower(F.trim(strip_junk(text)))

    status = (
        F.when(key.isNull(), "missing")
        .when(F.col("_known").isNull(), "unknown_customer")
        .when(key == F.col("_right_key"), "valid")
        .when(plain(name) == plain(F.col("_surname")), "repaired")
        .otherwise("name_differs")
    )
    usable = F.when(F.col("status").isin("valid", "repaired"), F.col("_right_key"))
    return joined.withColumn("status", status).select(*contacts.columns, usable.alias("repaired_key"), "status")
