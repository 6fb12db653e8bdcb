"""Reports on a few rows made up for the tests, with nulls and ties, against results worked out by hand."""

from decimal import Decimal as D

import pytest

from churnlens.operators import analyses, cleaning, quality
from churnlens.sources.tables import BANKCHURN, CUSTOMERINFO

# Customer 6 has no account, accounts from 7 on have no customer.
CUSTOMERS = [
    (1, "Abel", 30, "Female", D("10.00"), "North", "2020-01-01"),
    (2, "Bose", 40, "Female", D("20.01"), "North", "2020-5-5"),
    (3, "Cruz", None, "Male", D("15.00"), "South", "2020-02-02"),
    (4, "Diaz", 50, "Male", D("15.01"), "South", "2019-01-01"),
    (5, "Eder", 60, None, None, None, "2020-12-31"),
    (6, "Funk", 20, "Male", D("99.00"), "South", "2018-01-01"),
]
ACCOUNTS = [
    (1, 600, 2, D("100.00"), 1, 1, 1, 1, "Card Holder", "Active Member", "Exit"),
    (2, 700, 4, None, 2, 0, 0, 0, "No Card", "Inactive Member", "Retain"),
    (3, None, 3, D("300.00"), 2, 1, 1, 1, "Card Holder", "active member", "Exit"),
    (4, 500, None, D("300.00"), None, 2, None, 0, None, "Active Member", "Retain"),
    (5, 800, 5, D("50.00"), 1, 1, 0, 1, "Card Holder", "Inactive Member", "EXIT"),
    (7, 650, 1, D("0.00"), 2, 0, 1, 0, "No Card", None, "Retain "),
    (8, 650, 0, D("200.00"), None, 1, 0, 1, "Card Holder", "Active Member", "Exit"),
    (9, 400, 9, D("300.00"), 1, 0, 1, 0, "No Card", "Active Member", "Retain"),
    (10, 640, 1, D("0.01"), 1, 0, 0, 1, "No Card", "Inactive Member", "Exit"),
    (11, 640, 1, None, 2, 1, 0, 1, "Card Holder", "Inactive Member", "Exit"),
]


@pytest.fixture(scope="module")
def bank(spark):
    raw_customers, raw_accounts = spark.createDataFrame(CUSTOMERS, CUSTOMERINFO), spark.createDataFrame(ACCOUNTS, BANKCHURN)
    customers, accounts = cleaning.clean_customer_frame(raw_customers), cleaning.repair_active_flag(raw_accounts)
    return {
        "raw": {"customerinfo": raw_customers, "bankchurn": raw_accounts},
        "customers": customers,
        "accounts": accounts,
        "joined": customers.join(accounts, "customer_id"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


ORDERED = [
    # Both genders have a mean of 15.005.
    ("top_salary_gender", "joined", [("Female", 15.01, 1)]),
    ("exited_modal_products", "accounts", [(1, 2)]),
    ("retained_by_balance", "accounts", [(4, "Retain", D("300.00")), (9, "Retain", D("300.00")), (2, "Retain", None)]),
    ("segment_by_products", "accounts", [(1, 4), (2, 4), (None, 2)]),
]
UNORDERED = [
    ("card_status_crosstab", "accounts", {("Card Holder", 2, 2, 4, 0, 5), ("No Card", 1, 2, 1, 2, 4), (None, 1, 0, 0, 1, 1)}),
    (
        "exited_balance_by_products",
        "accounts",
        {
            (1, 50.01, D("0.01"), D("100.00"), D("100.01")),
            (2, 300.0, D("300.00"), D("300.00"), D("300.00")),
            (None, 200.0, D("200.00"), D("200.00"), D("200.00")),
        },
    ),
    ("geography_market_trends", "joined", {("North", 15.005, 1, 1), ("South", 15.005, 1, 1), (None, None, 0, 0)}),
    ("geography_risk_profile", "joined", {("North", 650.0, 35.0, 2), ("South", 500.0, 50.0, 2), (None, 800.0, 60.0, 1)}),
    ("geography_tenure_value", "joined", {("North", 3.0, 100.0), ("South", 3.0, 300.0), (None, 5.0, 50.0)}),
]


@pytest.mark.parametrize("name, table, expected", ORDERED)
def test_ordered_report(bank, name, table, expected):
    assert rows(getattr(analyses, name)(bank[table])) == expected


@pytest.mark.parametrize("name, table, expected", UNORDERED)
def test_report(bank, name, table, expected):
    got = rows(getattr(analyses, name)(bank[table]))
    assert len(got) == len(expected) and set(got) == expected


def test_latest_cohort(bank):
    got = rows(analyses.latest_cohort_churn_rate(bank["customers"], bank["joined"]))
    assert len(got) == 3 and set(got) == {(2020, "Female", 1, 2, 0.5), (2020, "Male", 1, 1, 1.0), (2020, None, 1, 1, 1.0)}


def test_labels_follow_repaired_flags(bank):
    labels = cleaning.refresh_account_labels(bank["raw"]["bankchurn"]).select("customer_id", "credit_card", "active_customer", "exit_customer")
    got = {r[0]: tuple(r[1:]) for r in labels.collect()}
    assert len(got) == len(ACCOUNTS)
    assert got[1] == ("Card Holder", "Inactive Member", "Exit")
    assert got[4] == (None, None, "Retain")
    assert got[5] == ("Card Holder", "Inactive Member", "Exit")
    assert got[7] == ("No Card", "Active Member", "Retain")


def test_missing_values(bank):
    got = rows(quality.missing_value_profile(bank["raw"]))
    assert len(got) == 18 and {r[0]: r[3] for r in got} == {"customerinfo": 6, "bankchurn": 10}
    assert {r[:3] for r in got if r[2]} == {
        *[("customerinfo", c, 1) for c in ("age", "gender", "estimated_salary", "geography")],
        *[("bankchurn", c, 1) for c in ("credit_score", "tenure", "is_active_member", "credit_card", "active_customer")],
        *[("bankchurn", c, 2) for c in ("balance", "num_of_products")],
    }


@pytest.mark.parametrize(
    "name, expected",
    [("salary_balance_corr_exited", 0.5), ("salary_balance_corr_retained", -1.0), ("salary_score_corr", -0.5)],
)
def test_correlations_skip_incomplete_pairs(spark, name, expected):
    left = [(1, 10, 3, 1), (2, 30, 1, 1), (3, 20, 2, 1), (None, 5, 9, 1)]
    stayed = [(1, 3, 3, 0), (2, 2, 1, 0), (3, 1, 2, 0), (9, None, None, 0)]
    schema = "estimated_salary decimal(18,2), balance decimal(18,2), credit_score int, exited int"
    pairs = [(a if a is None else D(a), b if b is None else D(b), s, e) for a, b, s, e in left + stayed]
    assert rows(getattr(analyses, name)(spark.createDataFrame(pairs, schema))) == [(expected,)]
