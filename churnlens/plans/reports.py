"""Churn and segmentation reports over a folder of the bank's tables.

Each function reads the tables it needs from ``source``, cleans them and
returns the report as a lazy DataFrame. Reports that keep only some
customers filter them before deduplication, so only those rows are
shuffled. Keyword options are passed to the
operator, for example ``churn_count_by_gender(spark, source, year=2020)`` or
``top_earners(spark, source, k=10)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import ends_with, parse_join_date
from churnlens.operators import analyses
from churnlens.plans.tables import BankTables


def balance_by_geography(spark: SparkSession, source: str, **options) -> DataFrame:
    """Customers, mean and total balance per region."""
    return analyses.balance_by_geography(BankTables(spark, source).joined, **options)


def top_earners(spark: SparkSession, source: str, months=(10, 11, 12), k: int = 5) -> DataFrame:
    """The five best-paid customers who joined in October to December."""
    t = BankTables(spark, source)
    candidates = t.customers_where(F.month("bank_doj").isin(*months))
    return analyses.top_earners(candidates, months=months, k=k)


def cardholder_avg_products(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean number of products held by card holders."""
    return analyses.cardholder_avg_products(BankTables(spark, source).accounts, **options)


def churn_count_by_gender(spark: SparkSession, source: str, year: int = 2019) -> DataFrame:
    """Exited customers per gender among 2019 joiners."""
    t = BankTables(spark, source)
    joiners = t.joined_where(F.year("bank_doj") == year)
    return analyses.churn_count_by_gender(joiners, year=year)


def credit_score_by_exit(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean credit score per exit flag value."""
    return analyses.credit_score_by_exit(BankTables(spark, source).accounts, **options)


def credit_score_gap(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean credit score of exited and retained accounts, and their gap."""
    return analyses.credit_score_gap(BankTables(spark, source).accounts, **options)


def top_salary_gender(spark: SparkSession, source: str, **options) -> DataFrame:
    """The gender with the highest mean salary and its active accounts."""
    return analyses.top_salary_gender(BankTables(spark, source).joined, **options)


def top_exit_rate_band(spark: SparkSession, source: str, **options) -> DataFrame:
    """The credit band with the highest exit rate."""
    return analyses.top_exit_rate_band(BankTables(spark, source).accounts, **options)


def exit_rate_by_credit_band(spark: SparkSession, source: str, **options) -> DataFrame:
    """Exit rate of every credit band, highest first."""
    return analyses.exit_rate_by_credit_band(BankTables(spark, source).accounts, **options)


def top_active_geography(spark: SparkSession, source: str, **options) -> DataFrame:
    """The region with most active customers of tenure over five years."""
    return analyses.top_active_geography(BankTables(spark, source).joined, **options)


def card_status_crosstab(spark: SparkSession, source: str, **options) -> DataFrame:
    """Activity and exit label counts per card label."""
    return analyses.card_status_crosstab(BankTables(spark, source).accounts, **options)


def exited_modal_products(spark: SparkSession, source: str, **options) -> DataFrame:
    """The most common product count among exited customers."""
    return analyses.exited_modal_products(BankTables(spark, source).accounts, **options)


def joiners_by_year(spark: SparkSession, source: str, **options) -> DataFrame:
    """New customers per joining year."""
    return analyses.joiners_by_year(BankTables(spark, source).customers, **options)


def joiners_by_month(spark: SparkSession, source: str, **options) -> DataFrame:
    """New customers per joining year and month."""
    return analyses.joiners_by_month(BankTables(spark, source).customers, **options)


def exited_balance_by_products(spark: SparkSession, source: str, **options) -> DataFrame:
    """Balance statistics of exited customers per product count."""
    return analyses.exited_balance_by_products(BankTables(spark, source).accounts, **options)


def retained_by_balance(spark: SparkSession, source: str, **options) -> DataFrame:
    """Every retained account, largest balance first."""
    return analyses.retained_by_balance(BankTables(spark, source).accounts, **options)


def gender_income_rank(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean salary per gender, ranked within each region."""
    return analyses.gender_income_rank(BankTables(spark, source).customers, **options)


def exited_tenure_by_age(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean tenure of exited customers per age bracket."""
    return analyses.exited_tenure_by_age(BankTables(spark, source).joined, **options)


def salary_balance_corr(spark: SparkSession, source: str, **options) -> DataFrame:
    """Correlation of salary and balance over all customers."""
    return analyses.salary_balance_corr(BankTables(spark, source).joined, **options)


def salary_balance_corr_exited(spark: SparkSession, source: str, **options) -> DataFrame:
    """Correlation of salary and balance among exited customers."""
    return analyses.salary_balance_corr_exited(BankTables(spark, source).joined, **options)


def salary_balance_corr_retained(spark: SparkSession, source: str, **options) -> DataFrame:
    """Correlation of salary and balance among retained customers."""
    return analyses.salary_balance_corr_retained(BankTables(spark, source).joined, **options)


def salary_score_corr(spark: SparkSession, source: str, **options) -> DataFrame:
    """Correlation of salary and credit score."""
    return analyses.salary_score_corr(BankTables(spark, source).joined, **options)


def salary_balance_corr_by_geography(spark: SparkSession, source: str, **options) -> DataFrame:
    """Correlation of salary and balance within each region."""
    return analyses.salary_balance_corr_by_geography(BankTables(spark, source).joined, **options)


def credit_band_churn_rank(spark: SparkSession, source: str, **options) -> DataFrame:
    """Credit bands dense-ranked by exited customers."""
    return analyses.credit_band_churn_rank(BankTables(spark, source).accounts, **options)


def cardholders_by_age(spark: SparkSession, source: str, **options) -> DataFrame:
    """Card holders per age bucket."""
    return analyses.cardholders_by_age(BankTables(spark, source).joined, **options)


def age_bands_below_avg_cards(spark: SparkSession, source: str, **options) -> DataFrame:
    """Age buckets with fewer cards than the mean bucket."""
    return analyses.age_bands_below_avg_cards(BankTables(spark, source).joined, **options)


def geography_churn_rank(spark: SparkSession, source: str, **options) -> DataFrame:
    """Regions ranked by exited customers and their mean balance."""
    return analyses.geography_churn_rank(BankTables(spark, source).joined, **options)


def surname_suffix_search(spark: SparkSession, source: str, suffix: str = "on") -> DataFrame:
    """Customers whose surname ends with 'on'."""
    t = BankTables(spark, source)
    matches = t.joined_where(ends_with("surname", suffix))
    return analyses.surname_suffix_search(matches, suffix=suffix)


def product_card_affinity(spark: SparkSession, source: str, **options) -> DataFrame:
    """Frequency of each product count and card label pair."""
    return analyses.product_card_affinity(BankTables(spark, source).accounts, **options)


def geography_market_trends(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean salary, active and exited label counts per region."""
    return analyses.geography_market_trends(BankTables(spark, source).joined, **options)


def geography_risk_profile(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean credit score, mean age and customers per region."""
    return analyses.geography_risk_profile(BankTables(spark, source).joined, **options)


def geography_tenure_value(spark: SparkSession, source: str, **options) -> DataFrame:
    """Mean tenure and balance per region."""
    return analyses.geography_tenure_value(BankTables(spark, source).joined, **options)


def segment_by_geography(spark: SparkSession, source: str, **options) -> DataFrame:
    """Customers per region, largest first."""
    return analyses.segment_by_geography(BankTables(spark, source).customers, **options)


def segment_by_age(spark: SparkSession, source: str, **options) -> DataFrame:
    """Customers per age group."""
    return analyses.segment_by_age(BankTables(spark, source).customers, **options)


def segment_by_products(spark: SparkSession, source: str, **options) -> DataFrame:
    """Accounts per product count, most common first."""
    return analyses.segment_by_products(BankTables(spark, source).accounts, **options)


def churn_risk(spark: SparkSession, source: str, **options) -> DataFrame:
    """Rule-based churn risk tier of every account."""
    return analyses.churn_risk(BankTables(spark, source).accounts, **options)


def churn_rate_by_cohort(spark: SparkSession, source: str, **options) -> DataFrame:
    """Churn rate per joining-year cohort."""
    return analyses.churn_rate_by_cohort(BankTables(spark, source).joined, **options)


def churn_rate_overall(spark: SparkSession, source: str, **options) -> DataFrame:
    """Churn rate over every account row."""
    return analyses.churn_rate_overall(BankTables(spark, source).accounts, **options)


def card_retention_impact(spark: SparkSession, source: str, **options) -> DataFrame:
    """Churn rate of card holders against non-holders."""
    return analyses.card_retention_impact(BankTables(spark, source).accounts, **options)


def cohort_churn_by_geography(spark: SparkSession, source: str, **options) -> DataFrame:
    """Churn rate per joining-year cohort within each region."""
    return analyses.cohort_churn_by_geography(BankTables(spark, source).joined, **options)


def segment_churn_rollup(spark: SparkSession, source: str, **options) -> DataFrame:
    """Churn counts and rates for every subset of four segment dimensions."""
    return analyses.segment_churn_rollup(BankTables(spark, source).joined, **options)


def tenure_retention_curve(spark: SparkSession, source: str, **options) -> DataFrame:
    """Share of customers still with the bank after each tenure year."""
    return analyses.tenure_retention_curve(BankTables(spark, source).accounts, **options)


def latest_cohort_churn_rate(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate per gender among customers of the latest joining year.

    The latest year is one scalar from a partial ``max`` over the delivered
    rows (repeated copies cannot change a maximum, so no deduplication is
    needed for it); only that year's customers are then deduplicated and
    joined.
    """
    t = BankTables(spark, source)
    latest = t.raw_customers.agg(F.max(F.year(parse_join_date("bank_doj")))).first()[0]
    cohort = t.customers_where(F.year("bank_doj") == F.lit(latest))
    return analyses.latest_cohort_churn_rate(cohort, cohort.join(t.accounts, "customer_id", "inner"))
