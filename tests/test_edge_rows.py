"""Operators on hand-made rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import analyses, cleaning, quality, quantiles
from tests.fixtures import raw_accounts, raw_customers


@pytest.fixture(scope="module")
def tables(spark):
    c = cleaning.clean_customer_frame(raw_customers(spark))
    a = cleaning.repair_active_flag(raw_accounts(spark))
    return {"c": c, "a": a, "j": c.join(a, "customer_id"), "raw_c": raw_customers(spark), "raw_a": raw_accounts(spark)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_join_date_parsing(tables):
    dates = dict(tables["c"].select("customer_id", "bank_doj").collect())
    assert dates[4] == dt.date(2019, 1, 5)
    assert dates[7] is None
    assert dates[5] == dt.date(2016, 2, 29)


def test_surname_audit_before_and_after_cleaning(tables):
    assert sorted(rows(quality.audit_surname(tables["raw_c"]).select("surname", "junk_position"))) == [
        ("Burton?", 7),
        ("H?", 2),
    ]
    assert quality.audit_surname(tables["c"]).count() == 0


def test_active_flag_audit_and_repair(tables):
    assert sorted(r[0] for r in quality.audit_active_flag(tables["raw_a"]).collect()) == [1, 6]
    assert quality.audit_active_flag(tables["a"]).count() == 0


def test_top_earners_tie_and_short_list(tables):
    assert [r[0] for r in analyses.top_earners(tables["c"]).collect()] == [1, 2, 6]


def test_cardholder_mean_is_unrounded(tables):
    assert analyses.cardholder_avg_products(tables["a"]).first()[0] == pytest.approx(10 / 6)


def test_churn_count_is_a_count(tables):
    assert sorted(rows(analyses.churn_count_by_gender(tables["j"]))) == [("Female", 2), ("Male", 1)]


def test_credit_score_gap_sign(tables):
    e, r, gap = analyses.credit_score_gap(tables["a"]).first()
    assert (e, r) == (742.25, 639.8)
    assert gap == pytest.approx(-102.45)


def test_top_exit_rate_band_tie_goes_to_smaller_name(tables):
    assert rows(analyses.top_exit_rate_band(tables["a"])) == [("Fair", 1, 1, 100.0)]


def test_top_active_geography_reads_repaired_flag(tables):
    assert rows(analyses.top_active_geography(tables["j"])) == [("West", 1)]


def test_gender_income_rank_shares_rank(tables):
    north = [r for r in analyses.gender_income_rank(tables["c"]).collect() if r.geography == "North"]
    assert {(r.gender, r.ranked) for r in north} == {("Female", 1), ("Male", 1)}


def test_exited_tenure_by_age_puts_minors_in_top_bracket(tables):
    assert sorted(rows(analyses.exited_tenure_by_age(tables["j"]))) == [
        ("18-30", 3.0),
        ("31-50", 3.5),
        ("50+", 7.0),
    ]


def test_credit_band_dense_rank(tables):
    assert rows(analyses.credit_band_churn_rank(tables["a"])) == [
        ("Very Good", 2, 1),
        ("Excellent", 1, 2),
        ("Fair", 1, 2),
    ]


def test_cardholders_by_overlapping_buckets(tables):
    assert sorted(rows(analyses.cardholders_by_age(tables["j"]))) == [
        ("18-30", 2),
        ("30-50", 2),
        ("50+", 1),
        ("Unknown", 1),
    ]


def test_buckets_below_mean_cards(tables):
    assert sorted(rows(analyses.age_bands_below_avg_cards(tables["j"]))) == [("50+", 1, 1), ("Unknown", 1, 2)]


def test_geography_churn_rank_rounds_half_cent_up(tables):
    assert rows(analyses.geography_churn_rank(tables["j"])) == [
        ("South", 2, 2500.01, 1),
        ("West", 1, 500.0, 2),
        ("North", 1, 0.0, 3),
    ]


def test_suffix_search_ignores_case_and_accents(tables):
    found = {r.customer_id: r.active_customer for r in analyses.surname_suffix_search(tables["j"]).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert found[1] == "Active Member"


def test_suffix_search_folds_stroke_letters(spark):
    from churnlens.functions import ends_with

    df = spark.createDataFrame([("NIELSØN",), ("Brón",), ("Bron ",), (None,)], "surname string")
    out = df.select(ends_with("surname", "on").alias("m")).collect()
    assert [r.m for r in out] == [True, True, False, None]


def test_segment_by_age_puts_null_in_top_bracket(tables):
    assert sorted(rows(analyses.segment_by_age(tables["c"]))) == [("18-30", 2), ("31-50", 4), ("50+", 3)]


def test_churn_risk_tiers(tables):
    tiers = {}
    for cid, tier in rows(analyses.churn_risk(tables["a"])):
        tiers.setdefault(tier, []).append(cid)
    assert sorted(tiers["High"]) == [1]
    assert sorted(tiers["Low"]) == [2, 5, 7]
    assert sorted(tiers["Medium"]) == [3, 4, 6, 8, 10]


def test_overall_churn_includes_unmatched_accounts(tables):
    assert rows(analyses.churn_rate_overall(tables["a"])) == [(4, 9, pytest.approx(4 / 9))]


def test_retained_outliers_exact_quartiles(tables):
    retained = tables["a"].where("exit_customer = 'Retain'").select("customer_id", "balance")
    q = quantiles.exact_percentiles(retained, "balance", [0.25, 0.75])
    assert q == {0.25: Decimal("1500.00"), 0.75: Decimal("4000.00")}
    assert [r[0] for r in quantiles.iqr_outliers(retained, "balance").collect()] == [7]


def test_empty_input_gives_one_row_with_nulls(tables):
    empty = tables["a"].where("false")
    assert rows(analyses.credit_score_gap(empty)) == [(None, None, None)]
    assert rows(analyses.churn_rate_overall(empty)) == [(0, 0, None)]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "estimated_salary double, balance double")
    assert analyses.salary_balance_corr(df).first()[0] is None
    one = df.limit(1)
    assert analyses.salary_balance_corr(one).first()[0] is None


def test_lookup_fails_on_duplicate_matched_key(spark, tables):
    lookup = spark.createDataFrame([(0, "Retain"), (1, "Exit"), (1, "Gone"), (7, "x"), (7, "y")], "exit_id int, exit_category string")
    with pytest.raises(Exception):
        cleaning.lookup_exit_category(tables["a"], lookup).collect()
    ok = spark.createDataFrame([(0, "Retain"), (1, "Exit"), (7, "x"), (7, "y")], "exit_id int, exit_category string")
    out = cleaning.lookup_exit_category(tables["a"], ok)
    assert out.count() == tables["a"].count()
    assert {(r.exited, r.exit_category) for r in out.collect()} == {(0, "Retain"), (1, "Exit")}


def test_rename_checks_columns(tables):
    renamed = cleaning.rename_card_column(tables["a"])
    assert "has_creditcard" in renamed.columns and "has_credit_card" not in renamed.columns
    with pytest.raises(ValueError):
        cleaning.rename_card_column(renamed)
    with pytest.raises(ValueError):
        cleaning.rename_card_column(renamed.withColumn("has_credit_card", renamed.has_creditcard))


def test_rounded_mean_halves_go_away_from_zero(spark):
    from churnlens.functions import rounded_mean

    df = spark.createDataFrame(
        [("a", Decimal("0.01")), ("a", Decimal("0.00")), ("b", Decimal("-0.01")), ("b", Decimal("0.00")),
         ("c", Decimal("1.00")), ("c", None), ("d", None)],
        "k string, v decimal(18,2)",
    )
    got = dict(df.groupBy("k").agg(rounded_mean("v", 2).alias("m")).collect())
    assert got == {"a": 0.01, "b": -0.01, "c": 1.0, "d": None}
