"""Model-backed queries: stable clusters and a churn model that ranks well."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import modeling
from churnlens.plans import models
from churnlens.plans.tables import BankTables
from tests.conftest import data_root


def test_kmeans_result_is_stable(spark, small_dir):
    out = models.customer_kmeans_segments(spark, small_dir)
    t = BankTables(spark, small_dir)
    base = t.joined.select("customer_id", *modeling.SEGMENT_FEATURES).dropna()
    z = modeling.standardize(base, modeling.SEGMENT_FEATURES)
    zcols = [f"z_{c}" for c in modeling.SEGMENT_FEATURES]
    pts = {r.customer_id: [r[c] for c in zcols] for r in z.select("customer_id", *zcols).collect()}
    res = out.collect()
    assert len(res) == len(pts)
    members = {}
    for r in res:
        members.setdefault(r.cluster, []).append(pts[r.customer_id])
    assert sorted(members) == [0, 1, 2, 3, 4]
    cents = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in members.items()}
    for r in res:
        p = pts[r.customer_id]
        d = {k: math.dist(p, c) for k, c in cents.items()}
        assert r.distance == pytest.approx(d[r.cluster], abs=1e-6)
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_standardize_constant_feature_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0)], "customer_id long, a double, b double")
    out = modeling.standardize(df, ["a", "b"]).orderBy("customer_id").collect()
    assert [r.z_a for r in out] == [0.0, 0.0]
    assert [r.z_b for r in out] == [-1.0, 1.0]


def test_churn_classifier_held_out_auc(spark, scratch):
    source = os.path.join(data_root(), "sf0.1")
    path = os.path.join(scratch, "model")
    scores, auc, saved = models.run_churn_classifier(spark, source, path)
    held_out = BankTables(spark, source).joined.where(F.pmod("customer_id", F.lit(5)) == 0).count()
    assert held_out >= 2000
    assert auc >= 0.72
    assert os.path.isdir(saved)
    stats = scores.agg(F.min("churn_probability"), F.max("churn_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == BankTables(spark, source).joined.count()
    # the saved model scores the same customers to the same probabilities
    rescored = modeling.score_churn(saved, BankTables(spark, source).joined)
    diff = scores.join(rescored.withColumnRenamed("churn_probability", "again"), "customer_id")
    assert diff.where(F.col("churn_probability") != F.col("again")).count() == 0
    assert diff.count() == stats[2]


def test_churn_drivers_rank_every_attribute(spark, small_dir):
    out = models.churn_drivers(spark, small_dir).collect()
    assert len({r.attribute for r in out}) == len(out) >= 8
    values = [r.information_value for r in out]
    assert values == sorted(values, reverse=True)
    assert out[0].driver_rank == 1


def test_tenure_value_model_covers_every_customer(spark, small_dir):
    out = models.tenure_value_model(spark, small_dir)
    total = out.agg(F.sum("customers")).first()[0]
    assert total == BankTables(spark, small_dir).joined.where("tenure is not null").count()


def test_churn_driver_values_match_pandas(spark, small_dir):
    """Information value of each attribute recomputed from the segment rows in pandas."""
    joined = BankTables(spark, small_dir).joined
    segs = modeling.churn_driver_segments(joined).toPandas()
    got = {r.attribute: r.information_value for r in modeling.churn_drivers(joined).collect()}
    for attr in [c for c in segs.columns if c != "exited"]:
        cells = segs.groupby(attr).agg(customers=("exited", "size"), churned=("exited", lambda s: int((s == 1).sum())))
        churned = cells["churned"] + 0.5
        stayed = cells["customers"] - cells["churned"] + 0.5
        pc, ps = churned / churned.sum(), stayed / stayed.sum()
        iv = float(((pc - ps) * (pc / ps).map(math.log)).sum())
        assert got[attr] == pytest.approx(iv, rel=1e-9)


def test_kmeans_on_few_customers(spark):
    # made-up customers: three tight groups, one of them a single customer
    rows = [(i, 30 + (i % 2), 50000.0, 600, 5, 1000.0, 1) for i in range(6)]
    rows += [(10 + i, 60, 150000.0 + i, 800, 9, 90000.0, 3) for i in range(4)]
    rows += [(99, 19, 10000.0, 350, 0, 0.0, 1)]
    df = spark.createDataFrame(
        rows, "customer_id long, age int, estimated_salary double, credit_score int, tenure int, balance double, num_of_products int"
    )
    out = modeling.kmeans_segments(df, k=3, seed=1).collect()
    assert len(out) == 11
    assert len({r.cluster for r in out}) == 3
    with pytest.raises(ValueError):
        modeling.kmeans_segments(df.limit(2), k=3, seed=1).collect()


def test_kmeans_computes_its_customers_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up customers of two kinds
    rows = [(i, 30 + i % 40, 1000.0 * i, 600 + i, i % 9, 50.0 * (i % 2), 1 + i % 2) for i in range(40)]
    df = spark.createDataFrame(
        rows, "customer_id long, age int, estimated_salary double, credit_score int, tenure int, balance double, num_of_products int"
    )
    assert modeling.kmeans_segments(df.mapInArrow(counted, df.schema), k=2).count() == 40
    assert read.value == 40


def test_segment_lifetime_matches_hand_computation(spark):
    # made-up accounts: segment s has tenures 0..2 with exits at 0 and 2;
    # segment t has one account of tenure 3, so years 0..3 all count in full
    rows = [("s", 0, 1), ("s", 0, 0), ("s", 1, 0), ("s", 2, 1), ("s", 2, 0), ("t", 3, 0)]
    df = spark.createDataFrame(rows, "seg string, tenure int, exited int")
    got = dict(modeling.segment_survival_lifetime(df, ["seg"]).collect())
    # s: S(0) = 1 - 1/5 = 0.8, S(1) = 0.8, S(2) = 0.8 * (1 - 1/2) = 0.4; lifetime = 1 + 0.8 + 0.8
    assert got["s"] == pytest.approx(2.6)
    assert got["t"] == pytest.approx(4.0)


def test_kmeans_that_keeps_moving_is_an_error(spark, small_dir):
    from churnlens.operators import modeling
    from churnlens.plans.tables import BankTables

    with pytest.raises(RuntimeError, match="still moved"):
        modeling.kmeans_segments(BankTables(spark, small_dir).joined, max_refinements=1)


def test_surname_endings_ignore_accents_but_not_blanks(spark):
    from churnlens.functions import ends_with

    names = ["Sim\u1ecdn", "Sim\u01a1n", "Sim\u01d2n", "Simo\u1e47", "Simo\u01f9", "Simo\u0301n", "Simon "]
    rows = spark.createDataFrame([(n,) for n in names], "s string").select(ends_with("s", "on").alias("m")).collect()
    assert [r.m for r in rows] == [True] * 6 + [False]
