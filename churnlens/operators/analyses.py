"""Churn and segmentation analyses over the clean tables.

Arguments are named by what they hold:

* ``customers`` - clean customers, one row per ``customer_id``
* ``accounts``  - clean accounts (activity flag repaired, labels as delivered)
* ``joined``    - ``customers`` inner-joined to ``accounts`` on ``customer_id``

Group keys compare exactly, so ``Male`` and ``male`` are two groups and NULL
is a group of its own. Counts are ``bigint``; years, months and ranks ``int``;
means and rates ``double``; money sums keep their exact decimal type. Every
``limit`` below is the feature itself (a top-k or a single best group) and is
given a full tie-breaking order, so its result is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import (
    age_bracket,
    age_bucket_overlap,
    age_bucket_strict,
    churn_risk_tier,
    credit_band,
    exact_mean,
    exact_mean_decimal,
    ends_with,
    pearson,
    rate,
    rounded_mean,
)

EXIT = "Exit"
RETAIN = "Retain"
ACTIVE = "Active Member"
INACTIVE = "Inactive Member"


def _count() -> F.Column:
    return F.count(F.lit(1))


def balance_by_geography(joined: DataFrame) -> DataFrame:
    """Customers, mean balance (2 dp) and total balance per region."""
    return joined.groupBy("geography").agg(
        _count().alias("number_of_customers"),
        rounded_mean("balance").alias("average_balance"),
        F.sum("balance").cast("decimal(38,2)").alias("total_account_balance"),
    )


def top_earners(customers: DataFrame, months=(10, 11, 12), k: int = 5) -> DataFrame:
    """The ``k`` best-paid customers who joined in one of ``months`` of any year."""
    return (
        customers.where(F.month("bank_doj").isin(*months))
        .select("customer_id", "surname", "bank_doj", "estimated_salary")
        .orderBy(F.desc_nulls_last("estimated_salary"), F.asc("customer_id"))
        .limit(k)
    )


def cardholder_avg_products(accounts: DataFrame) -> DataFrame:
    """Mean product count of card holders, unrounded."""
    return accounts.where(F.col("has_credit_card") == 1).agg(
        exact_mean("num_of_products").alias("avg_of_products")
    )


def churn_count_by_gender(joined: DataFrame, year: int = 2019) -> DataFrame:
    """Exited customers per gender among those who joined in ``year``.

    The year is a half-open date range rather than ``year(d) = y``, so the
    filter can be pushed into a scan of a typed snapshot.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (
        joined.where(
            (F.col("bank_doj") >= F.lit(start))
            & (F.col("bank_doj") < F.lit(end))
            & (F.col("exit_customer") == EXIT)
        )
        .groupBy("gender")
        .agg(_count().alias("churn_customers"))
    )


def credit_score_by_exit(accounts: DataFrame) -> DataFrame:
    """Mean credit score per value of the exit flag."""
    return accounts.groupBy("exited").agg(exact_mean("credit_score").alias("avg_credit_score"))


def credit_score_gap(accounts: DataFrame) -> DataFrame:
    """Mean credit score of ``Exit`` and ``Retain`` accounts, and retained minus exited.

    One pass with two conditional means instead of two filtered scans and a
    cross join of their one-row results.
    """
    exit_avg = exact_mean(F.when(F.col("exit_customer") == EXIT, F.col("credit_score")))
    retain_avg = exact_mean(F.when(F.col("exit_customer") == RETAIN, F.col("credit_score")))
    return accounts.agg(
        exit_avg.alias("avg_credit_score_of_exit_customers"),
        retain_avg.alias("avg_credit_score_of_retain_customers"),
    ).withColumn(
        "compared_avg",
        F.col("avg_credit_score_of_retain_customers") - F.col("avg_credit_score_of_exit_customers"),
    )


def top_salary_gender(joined: DataFrame) -> DataFrame:
    """The gender with the highest mean salary (2 dp) and its ``Active Member`` count."""
    return (
        joined.groupBy("gender")
        .agg(
            rounded_mean("estimated_salary").alias("avg_salary"),
            F.count_if(F.col("active_customer") == ACTIVE).alias("active_accounts"),
        )
        .orderBy(F.desc_nulls_last("avg_salary"), F.asc_nulls_last("gender"))
        .limit(1)
    )


def exit_rate_by_credit_band(accounts: DataFrame) -> DataFrame:
    """Rows, exits and exit percentage per credit band, highest rate first."""
    return (
        accounts.groupBy(credit_band("credit_score").alias("credit_band"))
        .agg(_count().alias("total_customers"), F.count_if(F.col("exited") == 1).alias("churned_customers"))
        .withColumn("exit_rate", rate(F.col("churned_customers"), F.col("total_customers"), 100.0))
        .orderBy(F.desc_nulls_last("exit_rate"), F.asc("credit_band"))
    )


def top_exit_rate_band(accounts: DataFrame) -> DataFrame:
    """The credit band with the highest exit percentage."""
    return (
        exit_rate_by_credit_band(accounts)
        .withColumnRenamed("credit_band", "credit_score_segment")
        .limit(1)
    )


def top_active_geography(joined: DataFrame, tenure_over: int = 5) -> DataFrame:
    """The region with most active members whose tenure exceeds ``tenure_over``.

    Reads the repaired activity flag, so exited customers never count.
    """
    return (
        joined.where((F.col("is_active_member") == 1) & (F.col("tenure") > tenure_over))
        .groupBy("geography")
        .agg(_count().alias("number_of_customers"))
        .orderBy(F.desc("number_of_customers"), F.asc_nulls_last("geography"))
        .limit(1)
    )


def card_status_crosstab(accounts: DataFrame) -> DataFrame:
    """Activity and exit label counts per card label."""
    return accounts.groupBy("credit_card").agg(
        F.count_if(F.col("active_customer") == ACTIVE).alias("active_customers"),
        F.count_if(F.col("active_customer") == INACTIVE).alias("inactive_customers"),
        F.count_if(F.col("exit_customer") == EXIT).alias("exit_customers"),
        F.count_if(F.col("exit_customer") == RETAIN).alias("retained_customers"),
        _count().alias("overall_total_customers"),
    )


def exited_modal_products(accounts: DataFrame) -> DataFrame:
    """The most common product count among ``Exit`` accounts, with its frequency."""
    return (
        accounts.where(F.col("exit_customer") == EXIT)
        .groupBy("num_of_products")
        .agg(_count().alias("num_of_customers"))
        .orderBy(F.desc("num_of_customers"), F.asc_nulls_last("num_of_products"))
        .limit(1)
    )


def joiners_by_year(customers: DataFrame) -> DataFrame:
    """New customers per joining year, ascending; unreadable dates form the NULL year."""
    return (
        customers.groupBy(F.year("bank_doj").alias("joining_year"))
        .agg(_count().alias("num_of_customers"))
        .orderBy(F.asc_nulls_first("joining_year"))
    )


def joiners_by_month(customers: DataFrame) -> DataFrame:
    """New customers per joining year and month; months without joiners are absent."""
    return (
        customers.groupBy(
            F.year("bank_doj").alias("joining_year"), F.month("bank_doj").alias("joining_month")
        )
        .agg(_count().alias("num_of_customers"))
        .orderBy(F.asc_nulls_first("joining_year"), F.asc_nulls_first("joining_month"))
    )


def exited_balance_by_products(accounts: DataFrame) -> DataFrame:
    """Balance mean (2 dp), minimum, maximum and total of ``Exit`` accounts per product count."""
    return (
        accounts.where(F.col("exit_customer") == EXIT)
        .groupBy("num_of_products")
        .agg(
            rounded_mean("balance").alias("avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.sum("balance").cast("decimal(38,2)").alias("total_balance"),
        )
    )


def retained_by_balance(accounts: DataFrame) -> DataFrame:
    """Every ``Retain`` account, largest balance first; a distributed range sort."""
    return (
        accounts.where(F.col("exit_customer") == RETAIN)
        .select("customer_id", "exit_customer", "balance")
        .orderBy(F.desc_nulls_last("balance"), F.asc("customer_id"))
    )


def gender_income_rank(customers: DataFrame) -> DataFrame:
    """Mean salary per gender within each region, ranked inside the region.

    The rank uses the unrounded mean (an exact decimal); the shown value is
    rounded to 2 dp. The window runs on the aggregated rows only.
    """
    grouped = customers.groupBy("geography", "gender").agg(
        exact_mean_decimal("estimated_salary").alias("_mean"),
        rounded_mean("estimated_salary").alias("avg_income"),
    )
    w = Window.partitionBy("geography").orderBy(F.desc_nulls_last("_mean"))
    return (
        grouped.withColumn("ranked", F.rank().over(w).cast("int"))
        .select("geography", "gender", "avg_income", "ranked")
        .orderBy(F.asc_nulls_last("geography"), "ranked", F.asc_nulls_last("gender"))
    )


def exited_tenure_by_age(joined: DataFrame) -> DataFrame:
    """Mean tenure (2 dp) of ``Exit`` customers per age bracket."""
    return (
        joined.where(F.col("exit_customer") == EXIT)
        .groupBy(age_bracket("age").alias("age_bracket"))
        .agg(rounded_mean("tenure").alias("average_tenure"))
    )


def _correlation(df: DataFrame, x: str, y: str, name: str) -> DataFrame:
    return df.agg(F.round(pearson(x, y), 4).alias(name))


def salary_balance_corr(joined: DataFrame) -> DataFrame:
    """Pearson r of salary and balance over all joined customers, 4 dp."""
    return _correlation(joined, "estimated_salary", "balance", "correlation_all_customers")


def salary_balance_corr_exited(joined: DataFrame) -> DataFrame:
    """Pearson r of salary and balance among customers with ``exited = 1``."""
    return _correlation(
        joined.where(F.col("exited") == 1), "estimated_salary", "balance", "correlation_churned_customers"
    )


def salary_balance_corr_retained(joined: DataFrame) -> DataFrame:
    """Pearson r of salary and balance among customers with ``exited = 0``."""
    return _correlation(
        joined.where(F.col("exited") == 0),
        "estimated_salary",
        "balance",
        "correlation_not_churned_customers",
    )


def salary_score_corr(joined: DataFrame) -> DataFrame:
    """Pearson r of salary and credit score over all joined customers."""
    return _correlation(joined, "estimated_salary", "credit_score", "correlation_salary_credit_score")


def salary_balance_corr_by_geography(joined: DataFrame) -> DataFrame:
    """Number of complete pairs and Pearson r of salary and balance per region."""
    both = F.col("estimated_salary").isNotNull() & F.col("balance").isNotNull()
    return joined.groupBy("geography").agg(
        F.count_if(both).alias("pairs"),
        F.round(pearson("estimated_salary", "balance"), 4).alias("correlation"),
    )


def credit_band_churn_rank(accounts: DataFrame) -> DataFrame:
    """Credit bands dense-ranked by their number of ``Exit`` accounts.

    The rank window has no partition key, so it runs in one task, but only
    on the at most six band rows left after the aggregation.
    """
    grouped = (
        accounts.where(F.col("exit_customer") == EXIT)
        .groupBy(credit_band("credit_score").alias("credit_score_category"))
        .agg(_count().alias("num_churned_customers"))
    )
    w = Window.orderBy(F.desc("num_churned_customers"))
    return grouped.withColumn("credit_rank", F.dense_rank().over(w).cast("int")).orderBy(
        "credit_rank", "credit_score_category"
    )


def cardholders_by_age(joined: DataFrame) -> DataFrame:
    """Card holders per age bucket (overlapping 18-30 / 30-50 / 50+ scheme)."""
    return (
        joined.where(F.col("has_credit_card") == 1)
        .groupBy(age_bucket_overlap("age").alias("age_bucket"))
        .agg(_count().alias("num_of_customers"))
    )


def age_bands_below_avg_cards(joined: DataFrame) -> DataFrame:
    """Age buckets whose card count is below the plain mean over the buckets present.

    The mean is a window over the (at most four) bucket rows, so the join and
    aggregation run once instead of once per use of the grouped result.
    """
    grouped = joined.groupBy(age_bucket_strict("age").alias("age_bucket")).agg(
        F.sum("has_credit_card").cast("bigint").alias("credit_card_count"),
        _count().alias("total_customers"),
    )
    threshold = F.avg("credit_card_count").over(Window.partitionBy())
    return (
        grouped.withColumn("_threshold", threshold)
        .where(F.col("credit_card_count") < F.col("_threshold"))
        .drop("_threshold")
    )


def geography_churn_rank(joined: DataFrame) -> DataFrame:
    """Regions ranked by exited customers, then by their mean balance (2 dp)."""
    grouped = (
        joined.where(F.col("exited") == 1)
        .groupBy("geography")
        .agg(_count().alias("num_churned_customers"), rounded_mean("balance").alias("avg_balance"))
    )
    w = Window.orderBy(F.desc("num_churned_customers"), F.desc_nulls_last("avg_balance"))
    return grouped.withColumn("location_rank", F.rank().over(w).cast("int")).orderBy(
        "location_rank", F.asc_nulls_last("geography")
    )


def surname_suffix_search(joined: DataFrame, suffix: str = "on") -> DataFrame:
    """Customers whose surname ends with ``suffix``, ignoring case and accents."""
    return joined.where(ends_with("surname", suffix)).select(
        "customer_id", "surname", "active_customer"
    )


def product_card_affinity(accounts: DataFrame) -> DataFrame:
    """Rows per (product count, card label) pair, most frequent first."""
    return (
        accounts.groupBy("num_of_products", "credit_card")
        .agg(_count().alias("usage_count"))
        .orderBy(
            F.desc("usage_count"), F.asc_nulls_last("num_of_products"), F.asc_nulls_last("credit_card")
        )
    )


def geography_market_trends(joined: DataFrame) -> DataFrame:
    """Mean salary and ``Active Member`` and ``Exit`` label counts per region."""
    return joined.groupBy(F.col("geography").alias("location")).agg(
        exact_mean("estimated_salary").alias("average_salary"),
        F.count_if(F.col("active_customer") == ACTIVE).alias("active_accounts"),
        F.count_if(F.col("exit_customer") == EXIT).alias("churned_customers"),
    )


def geography_risk_profile(joined: DataFrame) -> DataFrame:
    """Mean credit score, mean age and customers per region."""
    return joined.groupBy("geography").agg(
        exact_mean("credit_score").alias("average_credit_score"),
        exact_mean("age").alias("average_age"),
        _count().alias("customer_count"),
    )


def geography_tenure_value(joined: DataFrame) -> DataFrame:
    """Mean tenure and mean balance per region."""
    return joined.groupBy("geography").agg(
        exact_mean("tenure").alias("average_tenure"),
        exact_mean("balance").alias("average_account_balance"),
    )


def segment_by_geography(customers: DataFrame) -> DataFrame:
    """Customers per region, largest first."""
    return (
        customers.groupBy("geography")
        .agg(_count().alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("geography"))
    )


def segment_by_age(customers: DataFrame) -> DataFrame:
    """Customers per age group (18-30, 31-50, 50+)."""
    return customers.groupBy(age_bracket("age").alias("age_group")).agg(
        _count().alias("customer_count")
    )


def segment_by_products(accounts: DataFrame) -> DataFrame:
    """Accounts per product count, most common first."""
    return (
        accounts.groupBy("num_of_products")
        .agg(_count().alias("customers_count"))
        .orderBy(F.desc("customers_count"), F.asc_nulls_last("num_of_products"))
    )


def churn_risk(accounts: DataFrame, tenure_cut: int = 4) -> DataFrame:
    """Rule-based risk tier of every account; a map-only projection."""
    return accounts.select(
        "customer_id", churn_risk_tier("tenure", "num_of_products", tenure_cut).alias("churn_risk")
    )


def _churn_counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        _count().alias("total_customers"), F.count_if(F.col("exited") == 1).alias("churned_customers")
    ).withColumn("churn_rate", rate(F.col("churned_customers"), F.col("total_customers")))


def churn_rate_by_cohort(joined: DataFrame) -> DataFrame:
    """Churn rate per joining-year cohort, lowest rate first."""
    return (
        _churn_counts(joined, F.year("bank_doj").alias("joining_year"))
        .select("joining_year", "churned_customers", "total_customers", "churn_rate")
        .orderBy(F.asc_nulls_last("churn_rate"), F.asc_nulls_first("joining_year"))
    )


def churn_rate_overall(accounts: DataFrame) -> DataFrame:
    """Exits, rows and churn rate over every account row, joined or not."""
    return accounts.agg(
        F.count_if(F.col("exited") == 1).alias("total_churned_customers"),
        _count().alias("total_customers"),
    ).withColumn(
        "overall_churn_rate", rate(F.col("total_churned_customers"), F.col("total_customers"))
    )


def card_retention_impact(accounts: DataFrame) -> DataFrame:
    """Churn rate per card flag value and its difference from the overall rate.

    The overall rate is a window over the few grouped rows, so the table is
    scanned once.
    """
    grouped = _churn_counts(accounts, "has_credit_card")
    everyone = Window.partitionBy()
    overall = rate(
        F.sum("churned_customers").over(everyone), F.sum("total_customers").over(everyone)
    )
    return grouped.select(
        "has_credit_card",
        "total_customers",
        "churned_customers",
        "churn_rate",
        (F.col("churn_rate") - overall).alias("rate_vs_overall"),
    )


def cohort_churn_by_geography(joined: DataFrame) -> DataFrame:
    """Churn rate per joining-year cohort within each region."""
    return _churn_counts(joined, "geography", F.year("bank_doj").alias("joining_year")).select(
        "geography", "joining_year", "total_customers", "churned_customers", "churn_rate"
    )


ROLLUP_DIMENSIONS = ["geography", "gender", "age_bracket", "credit_band"]


def segment_churn_rollup(joined: DataFrame) -> DataFrame:
    """Churn counts and rates for every subset of region, gender, age bracket and band.

    Customers are counted once per full combination of values; ``cube`` then
    expands only those few rows. ``grouping_id`` tells a rolled-up dimension
    apart from a NULL value of it.
    """
    dims = joined.select(
        "geography",
        "gender",
        age_bracket("age").alias("age_bracket"),
        credit_band("credit_score").alias("credit_band"),
        "exited",
    )
    counts = dims.groupBy(*ROLLUP_DIMENSIONS).agg(
        _count().alias("_total"), F.count_if(F.col("exited") == 1).alias("_churned")
    )
    cubed = counts.cube(*ROLLUP_DIMENSIONS).agg(
        F.grouping_id().alias("_gid"),
        F.sum("_total").alias("total_customers"),
        F.sum("_churned").alias("churned_customers"),
    )
    n = len(ROLLUP_DIMENSIONS)
    # bit (n - 1 - i) of grouping_id is 1 when dimension i is rolled up
    names = [
        F.when(F.col("_gid").bitwiseAND(1 << (n - 1 - i)) == 0, F.lit(d))
        for i, d in enumerate(ROLLUP_DIMENSIONS)
    ]
    return cubed.select(
        *ROLLUP_DIMENSIONS,
        F.concat_ws(",", *names).alias("grouped_dims"),
        "total_customers",
        "churned_customers",
        rate(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"),
    )


def latest_cohort_churn_rate(customers: DataFrame, joined: DataFrame) -> DataFrame:
    """Churn rate per gender among customers who joined in the latest year present.

    The latest year is a one-row global aggregate joined back, so nothing is
    collected to the driver; a one-row side is safe to broadcast.
    """
    latest = customers.agg(F.max(F.year("bank_doj")).alias("joining_year"))
    cohort = joined.withColumn("joining_year", F.year("bank_doj")).join(
        F.broadcast(latest), "joining_year"
    )
    return _churn_counts(cohort, "joining_year", "gender").select(
        "joining_year", "gender", "churned_customers", "total_customers", "churn_rate"
    )


def tenure_retention_curve(accounts: DataFrame) -> DataFrame:
    """Kaplan-Meier style survival by tenure year, exits counted at their tenure.

    Counts per tenure are aggregated first; the running sums and the running
    product then run over at most one row per tenure value.
    """
    per_tenure = (
        accounts.where(F.col("tenure").isNotNull())
        .groupBy("tenure")
        .agg(_count().alias("_rows"), F.count_if(F.col("exited") == 1).alias("exits"))
    )
    at_risk = F.sum("_rows").over(
        Window.orderBy(F.desc("tenure")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_risk = per_tenure.withColumn("at_risk", at_risk).withColumn(
        "_factor", F.lit(1.0) - F.col("exits").cast("double") / F.col("at_risk").cast("double")
    )
    factors = F.collect_list("_factor").over(
        Window.orderBy("tenure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    survival = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    return with_risk.select(
        "tenure", F.col("at_risk").cast("bigint").alias("at_risk"), "exits", survival.alias("survival")
    ).orderBy("tenure")
