"""Approximate queries stay within their error bounds; samples have exact sizes."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.plans import feed, quality
from churnlens.plans.tables import BankTables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_categorical_profile_approx_close_to_exact(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {(r.table_name, r.column_name): r for r in quality.categorical_profile(spark, source).collect()}
    approx = quality.categorical_profile_approx(spark, source).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        if e.distinct_count <= 100:
            assert r.distinct_count == e.distinct_count
        else:
            assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        assert r.is_categorical == e.is_categorical
        assert r.all_categorical == e.all_categorical


def test_daily_distinct_customers_close_to_exact(spark, small_dir):
    exact = {r.event_date: r for r in feed.daily_update_counts(spark, small_dir).collect()}
    for r in feed.distinct_updated_customers_daily_approx(spark, small_dir).collect():
        e = exact[r.event_date]
        assert r.updates == e.updates
        if e.customers <= 100:
            assert r.approx_customers == e.customers
        else:
            assert abs(r.approx_customers - e.customers) <= 0.05 * e.customers


def _sorted_retained(spark, source):
    t = BankTables(spark, source)
    return [
        r.balance
        for r in t.accounts.where("exit_customer = 'Retain' and balance is not null")
        .select("balance").orderBy("balance").collect()
    ]


def test_approx_outliers_bracketed_by_admissible_fences(spark, small_dir):
    values = _sorted_retained(spark, small_dir)
    n = len(values)
    slack = 0.01 * n

    def admissible(p):
        return [v for i, v in enumerate(values, start=1) if abs(i - p * n) <= slack]

    q1s, q3s = admissible(0.25), admissible(0.75)
    k = Decimal("1.5")
    lo_fences = [q1 - k * (q3 - q1) for q1 in (min(q1s), max(q1s)) for q3 in (min(q3s), max(q3s))]
    hi_fences = [q3 + k * (q3 - q1) for q1 in (min(q1s), max(q1s)) for q3 in (min(q3s), max(q3s))]
    out = {r.customer_id: r.balance for r in quality.retained_balance_outliers_approx(spark, small_dir).collect()}
    t = BankTables(spark, small_dir)
    retained = t.accounts.where("exit_customer = 'Retain' and balance is not null").collect()
    for r in retained:
        always = r.balance < min(lo_fences) or r.balance > max(hi_fences)
        sometimes = r.balance < max(lo_fences) or r.balance > min(hi_fences)
        if always:
            assert r.customer_id in out
        if r.customer_id in out:
            assert sometimes


def test_balance_percentiles_rank_bounds(spark, small_dir):
    t = BankTables(spark, small_dir)
    groups = {}
    for r in t.joined.where("balance is not null").select("geography", "balance").collect():
        groups.setdefault(r.geography, []).append(r.balance)
    for r in quality.balance_percentiles_by_geography(spark, small_dir).collect():
        vals = sorted(groups.get(r.geography, []))
        n = len(vals)
        assert r.customers == n
        ps = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert ps == sorted(ps)
        for p, got in zip([0.10, 0.25, 0.50, 0.75, 0.90], ps):
            target = math.ceil(p * n)
            slack = max(0.01 * n, 1)
            positions = [i for i, v in enumerate(vals, start=1) if v == got]
            assert any(abs(i - target) <= slack for i in positions)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stratified_sample_sizes_and_repeatability(spark, request, folder):
    source = request.getfixturevalue(folder)
    t = BankTables(spark, source)
    sizes = {r.geography: r.n for r in t.joined.groupBy("geography").agg(F.count("*").alias("n")).collect()}
    first = quality.stratified_customer_sample(spark, source, seed=3).collect()
    again = quality.stratified_customer_sample(spark, source, seed=3).collect()
    other = quality.stratified_customer_sample(spark, source, seed=4).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    ids = [r.customer_id for r in first]
    assert len(ids) == len(set(ids))
    drawn = {}
    for r in first:
        drawn[r.geography] = drawn.get(r.geography, 0) + 1
    assert drawn == {g: math.ceil(n / 100) for g, n in sizes.items()}


def test_stratified_sample_with_a_hot_stratum(spark):
    from churnlens.operators.sampling import stratified_sample

    # made-up rows: one stratum holds most of them, one stratum is NULL
    rows = [(i, "hot" if i % 10 else ("cold" if i % 20 else None)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, s string")
    out = stratified_sample(df, "s", "id", fraction=0.013, seed=1, bucket_bits=6)
    counts = {r.s: r.n for r in out.groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert counts == {"hot": math.ceil(18_000 * 0.013), "cold": 13, None: 13}


def test_stratified_sample_equals_brute_force_selection(spark, odd_dir):
    """The bucketed cut picks exactly the rows a full sort per stratum would pick."""
    from churnlens.operators.sampling import stratified_sample

    joined = BankTables(spark, odd_dir).joined.select("customer_id", "geography", "exited")
    got = sorted(r.customer_id for r in stratified_sample(joined, "geography", "customer_id", 0.05, 9, 6).collect())
    keyed = joined.select("customer_id", "geography", F.xxhash64("customer_id", F.lit(9)).alias("h")).toPandas()
    keyed["g"] = keyed["geography"].fillna("\0null")
    want = []
    for _, group in keyed.groupby("g"):
        take = math.ceil(len(group) * 5 / 100)
        want += list(group.sort_values(["h", "customer_id"]).head(take)["customer_id"])
    assert got == sorted(want)


def test_daily_distinct_customers_sketch_path(spark):
    """On the larger tables days hold a few hundred customers, so the sketch answers."""
    import os

    from tests.conftest import data_root

    source = os.path.join(data_root(), "sf0.1")
    exact = {r.event_date: r.customers for r in feed.daily_update_counts(spark, source).collect()}
    approx = {r.event_date: r.approx_customers for r in feed.distinct_updated_customers_daily_approx(spark, source).collect()}
    assert approx.keys() == exact.keys()
    assert sum(1 for d in exact if exact[d] > 200) > 100
    for d, n in exact.items():
        if n <= 100:
            assert approx[d] == n
        else:
            assert abs(approx[d] - n) <= 0.05 * n
