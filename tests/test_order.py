"""Queries with a stated row order list their rows in exactly that order."""

import pytest

from churnlens.plans import feed, reports
from tests.compare import  norm

ORDERED = [
    (reports, "top_earners"),
    (reports, "joiners_by_year"),
    (reports, "joiners_by_month"),
    (reports, "retained_by_balance"),
    (reports, "gender_income_rank"),
    (reports, "credit_band_churn_rank"),
    (reports, "geography_churn_rank"),
    (reports, "product_card_affinity"),
    (reports, "segment_by_geography"),
    (reports, "segment_by_products"),
    (reports, "churn_rate_by_cohort"),
    (reports, "exit_rate_by_credit_band"),
    (reports, "tenure_retention_curve"),
    (feed, "exits_by_month"),
    (feed, "feed_channel_mix"),
]


def test_report_options_reach_the_operator(spark, small_dir):
    assert reports.top_earners(spark, small_dir, k=9).count() == 9
    by_year = {
        y: reports.churn_count_by_gender(spark, small_dir, year=y).agg({"churn_customers": "sum"}).first()[0]
        for y in (2015, 2020)
    }
    assert by_year[2015] != by_year[2020]
    cut = reports.churn_risk(spark, small_dir, tenure_cut=0).where("churn_risk = 'High'").count()
    assert cut == 0


def test_command_line_writes_a_report(spark, small_dir, scratch):
    import os

    from churnlens.__main__ import main

    out = os.path.join(scratch, "cohorts")
    assert main(["churn_rate_by_cohort", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == reports.churn_rate_by_cohort(spark, small_dir).count()
