"""Physical plans stay on the JVM, push work into the scans and avoid cross joins."""

import pytest

from churnlens.plans import feed, quality, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [
    (reports, n)
    for n in [
        "balance_by_geography", "top_earners", "churn_count_by_gender", "credit_score_gap",
        "top_salary_gender", "gender_income_rank", "geography_churn_rank", "surname_suffix_search",
        "segment_churn_rollup", "latest_cohort_churn_rate", "tenure_retention_curve", "card_retention_impact",
        "age_bands_below_avg_cards", "salary_balance_corr",
    ]
] + [(feed, n) for n in ["account_state_as_of", "exits_by_month", "late_update_report",
                        "customer_key_join", "retention_offer_effect"]] + [
    (quality, n) for n in ["duplicate_customer_report", "orphan_account_report", "invalid_account_values",
                           "missing_value_profile", "lookup_exit_category", "stratified_customer_sample"]
]


@pytest.mark.parametrize("module,name", ALL)
def test_no_python_or_cartesian(spark, small_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name}: {bad}"


def test_top_k_does_not_sort_everything(spark, small_dir):
    plan = plan_text(reports.top_earners(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = reports.churn_count_by_gender(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(exit_customer), EqualTo(exit_customer,Exit)" in plan
    assert "ReadSchema: struct<customer_id:bigint,exit_customer:string>" in plan


def test_join_reuses_dedup_partitioning(spark, small_dir):
    # deduplication already partitions customers by id, so only accounts are shuffled for the join
    from churnlens.plans.tables import BankTables

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = BankTables(spark, small_dir).joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(customer_id") == 2


def test_bucketed_clean_tables_join_without_shuffle(spark, small_dir, scratch):
    from churnlens.plans import jobs

    tables = jobs.run_bucketed_clean_tables(spark, small_dir, "bucket_test", scratch, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables["customers"].join(tables["accounts"], "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("drop table if exists bucket_test_customers")
        spark.sql("drop table if exists bucket_test_accounts")
    assert "Exchange" not in plan
    from churnlens.plans.tables import BankTables

    assert rows == BankTables(spark, small_dir).joined.count()


@pytest.mark.parametrize(
    "name", ["account_state_as_of", "latest_account_state", "exits_by_month", "balance_change_summary", "late_update_report"]
)
def test_feed_queries_use_no_window_over_customers(spark, small_dir, name):
    # a window partitioned by customer would sort the hot account's rows in one task
    plan = plan_text(getattr(feed, name)(spark, small_dir))
    assert "Window" not in plan
    assert "partial_" in plan or "SortAggregate" in plan
