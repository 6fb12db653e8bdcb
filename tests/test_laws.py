"""Invariants the queries must keep on the full tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import analyses, cleaning, feed, quality, quantiles
from churnlens.plans import jobs
from churnlens.plans.tables import BankTables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bank(spark, request):
    import os

    from tests.conftest import data_root

    return BankTables(spark, os.path.join(data_root(), request.param))


def test_cleaning_is_idempotent(bank):
    once = bank.customers
    twice = cleaning.clean_customer_frame(once.withColumn("bank_doj", F.date_format("bank_doj", "yyyy-MM-dd")))
    assert_same_rows(twice.collect(), once.collect(), "customers")
    a1 = bank.accounts
    assert_same_rows(cleaning.repair_active_flag(a1).collect(), a1.collect(), "accounts")


def test_repair_changes_exactly_the_audited_rows(bank):
    raw, clean = bank.raw_accounts, bank.accounts
    changed = raw.exceptAll(clean).count()
    assert changed == quality.audit_active_flag(raw).count()
    assert quality.audit_active_flag(clean).count() == 0
    assert quality.audit_surname(bank.customers).count() == 0


def test_one_row_per_customer(bank):
    assert bank.customers.count() == bank.raw_customers.select("customer_id").distinct().count()


def test_segment_counts_add_up(bank):
    n = bank.customers.count()
    assert analyses.segment_by_geography(bank.customers).agg(F.sum("customer_count")).first()[0] == n
    assert analyses.segment_by_age(bank.customers).agg(F.sum("customer_count")).first()[0] == n
    assert analyses.joiners_by_year(bank.customers).agg(F.sum("num_of_customers")).first()[0] == n
    joined = bank.joined.count()
    assert analyses.balance_by_geography(bank.joined).agg(F.sum("number_of_customers")).first()[0] == joined
    total = bank.accounts.count()
    assert analyses.product_card_affinity(bank.accounts).agg(F.sum("usage_count")).first()[0] == total


def test_months_roll_up_to_years(bank):
    by_month = analyses.joiners_by_month(bank.customers).groupBy("joining_year").agg(
        F.sum("num_of_customers").cast("bigint").alias("n")
    )
    assert_same_rows(by_month.collect(), analyses.joiners_by_year(bank.customers).collect(), "rollup")


def test_cohorts_by_region_sum_to_cohorts(bank):
    regional = analyses.cohort_churn_by_geography(bank.joined).groupBy("joining_year").agg(
        F.sum("churned_customers").cast("bigint"), F.sum("total_customers").cast("bigint")
    )
    overall = analyses.churn_rate_by_cohort(bank.joined).select("joining_year", "churned_customers", "total_customers")
    assert_same_rows(regional.collect(), overall.collect(), "cohorts")


def test_rollup_subsets_add_to_grand_total(bank):
    cube = analyses.segment_churn_rollup(bank.joined)
    sums = cube.groupBy("grouped_dims").agg(F.sum("total_customers").alias("n"), F.sum("churned_customers").alias("c")).collect()
    assert len(sums) == 16
    assert len({(r.n, r.c) for r in sums}) == 1
    assert sums[0].n == bank.joined.count()


def test_survival_never_increases(bank):
    s = [r.survival for r in analyses.tenure_retention_curve(bank.accounts).collect()]
    assert all(0.0 <= x <= 1.0 for x in s)
    assert all(a >= b for a, b in zip(s, s[1:]))


def test_credit_score_views_agree(bank):
    by_flag = dict(analyses.credit_score_by_exit(bank.accounts).collect())
    consistent = bank.accounts.where(
        "(exited = 1 and exit_customer = 'Exit') or (exited = 0 and exit_customer = 'Retain')"
    )
    gap = analyses.credit_score_gap(consistent).first()
    flag_only = dict(analyses.credit_score_by_exit(consistent).collect())
    assert gap[0] == pytest.approx(flag_only.get(1))
    assert gap[1] == pytest.approx(flag_only.get(0))
    assert set(by_flag) <= {0, 1}


def test_orphans_account_for_the_join(bank):
    orphans = dict(quality.orphan_account_report(bank.raw_customers, bank.raw_accounts).groupBy("side").count().collect())
    joined = bank.joined.count()
    assert joined + orphans.get("customer_only", 0) == bank.customers.count()
    assert joined + orphans.get("account_only", 0) == bank.accounts.count()


def test_as_of_after_every_event_equals_latest(bank):
    import datetime as dt

    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert_same_rows(
        feed.account_state_as_of(bank.updates, late).collect(),
        feed.latest_account_state(bank.updates).collect(),
        "as of",
    )


def test_merge_ignores_repeats_and_order(bank):
    once = feed.apply_account_updates(bank.raw_accounts, bank.updates)
    repeated = bank.updates.unionByName(bank.updates).orderBy(F.rand(5))
    assert_same_rows(feed.apply_account_updates(bank.raw_accounts, repeated).collect(), once.collect(), "repeat")
    again = feed.apply_account_updates(once, bank.updates)
    assert_same_rows(again.collect(), once.collect(), "merge twice")


def test_versioned_merge_keeps_previous_version(spark, small_dir, scratch):
    first = jobs.run_apply_account_updates(spark, small_dir, scratch + "/accounts")
    second = jobs.run_apply_account_updates(spark, small_dir, scratch + "/accounts")
    assert first.metrics["version"] == 1 and second.metrics["version"] == 2
    assert_same_rows(second.table.collect(), first.table.collect(), "re-merge")
    from churnlens.sources.storage import VersionedTable

    t = VersionedTable(spark, scratch + "/accounts")
    assert t.versions() == [1, 2]
    assert t.read(1).count() == t.read(2).count()


def test_validation_splits_every_distinct_update(spark, small_dir, scratch):
    result = jobs.run_validate_account_updates(spark, small_dir, scratch + "/checked")
    accepted = jobs.validated_feed(result).count()
    rejected = jobs.quarantined_updates(result).count()
    assert accepted + rejected == BankTables(spark, small_dir).updates.select("update_id").distinct().count()
    assert sum(result.metrics.values()) == accepted + rejected


def test_clean_jobs_report_their_figures(spark, small_dir, scratch):
    c = jobs.run_clean_customers(spark, small_dir, scratch + "/c")
    assert c.metrics["unreadable_join_dates"] == quality.unparseable_join_dates(
        BankTables(spark, small_dir).unique_customers
    ).count()
    a = jobs.run_clean_accounts(spark, small_dir, scratch + "/a")
    assert a.metrics["repaired_rows"] == quality.audit_active_flag(BankTables(spark, small_dir).raw_accounts).count()
    with pytest.raises(Exception):
        jobs.run_clean_accounts(spark, small_dir, scratch + "/a")


def test_exact_percentiles_match_brute_force(spark, bank):
    vals = sorted(
        r.balance for r in bank.accounts.where("balance is not null").select("balance").collect()
    )
    got = quantiles.exact_percentiles(bank.accounts, "balance", [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])
    n = len(vals)
    from decimal import Decimal

    for p, v in got.items():
        pos = Decimal(str(p)) * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        assert v == vals[lo] + (pos - lo) * (vals[hi] - vals[lo])


def test_exact_percentiles_narrow_over_several_passes(spark, monkeypatch):
    from churnlens.operators import quantiles as q

    df = spark.createDataFrame([(v,) for v in [None, -7, -7, 0, 3, 900, 10**12]], "v long")
    monkeypatch.setattr(q, "RANGES", 50)
    assert q.exact_percentiles(df, "v", [0.0, 0.2, 0.5, 0.7, 1.0]) == {0.0: -7, 0.2: -7, 0.5: Decimal("1.5"), 0.7: Decimal("451.5"), 1.0: 10**12}


def test_late_deliveries_merge_in_any_order(spark, bank):
    row = bank.updates.where("balance is not null").limit(1).withColumn("customer_id", F.lit(1).cast("long"))

    def delivery(day, update_id, balance):
        return (
            row.withColumn("event_ts", F.lit(f"2025-01-{day} 00:00:00").cast("timestamp"))
            .withColumn("load_ts", F.lit("2025-02-01 00:00:00").cast("timestamp"))
            .withColumn("update_id", F.lit(update_id).cast("long"))
            .withColumn("balance", F.lit(balance).cast("decimal(18,2)"))
        )

    none = bank.raw_accounts.limit(0)
    late, newest, tie = delivery("05", 3, 50), delivery("20", 1, 100), delivery("20", 2, 200)
    for order in ([late, newest, tie], [tie, newest, late], [newest.union(late).union(tie)]):
        table = none
        for updates in order:
            table = feed.apply_account_updates(table, updates)
        assert [(r.balance, r.last_update_id) for r in table.collect()] == [(200, 2)]


def test_merge_keeps_a_renamed_card_column(spark, small_dir, scratch):
    jobs.run_rename_card_column(spark, small_dir, scratch + "/renamed")
    merged = jobs.run_apply_account_updates(spark, small_dir, scratch + "/renamed").table
    assert "has_creditcard" in merged.columns and "has_credit_card" not in merged.columns


def test_report_suite_publishes_every_report(spark, small_dir, scratch):
    result = jobs.run_churn_report_suite(spark, small_dir, scratch + "/suite")
    listed = {r.report: r for r in result.table.collect()}
    assert set(listed) == set(jobs.SUITE_REPORTS)
    t = BankTables(spark, small_dir)
    direct = analyses.geography_churn_rank(t.joined).collect()
    written = spark.read.parquet(listed["geography_churn_rank"].path).collect()
    assert_same_rows(written, direct, "suite report")
    assert listed["geography_churn_rank"].row_count == len(direct)


@pytest.mark.parametrize(
    "name",
    [
        "balance_by_geography", "gender_income_rank", "geography_churn_rank", "salary_balance_corr",
        "segment_churn_rollup", "tenure_retention_curve", "churn_rate_by_cohort", "exited_tenure_by_age",
    ],
)
def test_partitioning_changes_no_result(spark, bank, name):
    fn = getattr(analyses, name)
    one = cleaning.clean_customer_frame(bank.raw_customers.coalesce(1))
    many = cleaning.clean_customer_frame(bank.raw_customers.repartition(13))
    a_one = cleaning.repair_active_flag(bank.raw_accounts.coalesce(1))
    a_many = cleaning.repair_active_flag(bank.raw_accounts.repartition(17))
    arg = fn.__code__.co_varnames[0]
    if arg == "joined":
        left, right = fn(one.join(a_one, "customer_id")), fn(many.join(a_many, "customer_id"))
    elif arg == "customers":
        left, right = fn(one), fn(many)
    else:
        left, right = fn(a_one), fn(a_many)
    assert_same_rows(left.collect(), right.collect(), name)


def test_broadcast_limits_do_not_change_results(bank):
    direct = cleaning.lookup_exit_category(bank.raw_accounts, bank.exit_categories)
    shuffled = cleaning.lookup_exit_category(bank.raw_accounts, bank.exit_categories, broadcast_limit=0)
    assert_same_rows(shuffled.collect(), direct.collect(), "lookup")
    small = feed.validate_account_updates(bank.updates, bank.raw_accounts)
    large = feed.validate_account_updates(bank.updates, bank.raw_accounts, broadcast_limit=0)
    assert_same_rows(large.collect(), small.collect(), "validation")


def test_year_partitioned_customers_prune_on_year(spark, small_dir, scratch):
    import re

    plain = jobs.run_clean_customers(spark, small_dir, scratch + "/plain").table
    by_year = jobs.run_clean_customers(spark, small_dir, scratch + "/by_year", partition_by_year=True).table
    assert_same_rows(by_year.drop("joining_year").collect(), plain.collect(), "partitioned")
    cohort = by_year.where("joining_year = 2019")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = cohort._jdf.queryExecution().explainString(mode)
    assert re.search(r"PartitionFilters: \[.*\(joining_year#\d+ = 2019\)\]", text), text
    assert cohort.count() == plain.where("year(bank_doj) = 2019").count()


def test_snapshot_never_replaces_an_existing_folder(spark, scratch):
    import os

    from churnlens.sources.storage import write_snapshot

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    target = os.path.join(scratch, "snap")
    assert sorted(tuple(r) for r in write_snapshot(df, target).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        write_snapshot(df, target)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b")]
