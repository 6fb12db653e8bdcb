"""Reports on changes, contacts and product records, on rows made up for the tests, against results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from churnlens.operators import analyses, contacts, feed, holdings, quality
from churnlens.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(df, expected):
    """The rows of ``df`` are those expected, in any order."""
    got = rows(df)
    assert len(got) == len(expected) and set(got) == set(expected)


def utc(month, day, hour=0, second=0, micro=0):
    return dt.datetime(2024, month, day, hour, 0, second, micro, tzinfo=dt.timezone.utc)


# Change 1 is delivered twice; changes 3 and 4 happen at one time; customer 99 is unknown to the bank.
UPDATES = [
    (1, 1, utc(3, 31, 12), utc(4, 1, 12), D("100.00"), 1, "branch"),
    (1, 1, utc(3, 31, 12), utc(4, 1, 12), D("100.00"), 1, "branch"),
    (2, 1, utc(5, 1), utc(5, 2, 0, 0, 500_000), None, 1, "app"),
    (3, 3, utc(3, 10), utc(3, 10), D("50.00"), 0, "app"),
    (4, 3, utc(3, 10), utc(3, 10, 0, 59), D("20.00"), 1, None),
    (5, 5, utc(4, 1, 0, 2), utc(4, 1, 0, 0, 500_000), D("7.00"), 1, "app"),
    (6, 99, utc(4, 15), utc(4, 16, 1), None, 1, "app"),
]
# Contact 4 misspells its key; contacts 1 and 2 are alike but for their time.
CONTACTS = [
    (1, "1_Abel", utc(3, 1, 12), "phone", "retention_offer"),
    (2, "1_Abel", utc(5, 20), "phone", "retention_offer"),
    (3, "2_Bose", utc(1, 1), "email", "retention_offer"),
    (4, "3_cruz", utc(3, 9), "email", "retention_offer"),
    (5, "3_Cruz", utc(2, 8), "email", "no_answer"),
    (6, None, utc(3, 9), "email", "retention_offer"),
    (7, "5_Eder", utc(4, 1, 0, 2), "phone", None),
    (8, "4_Diaz", utc(4, 1), "email", "no_answer"),
]
# Customer 6 has no surname and so no key.
CUSTOMERS = [(1, "Abel", 1), (2, "Bose", 0), (3, "Cruz", 1), (4, "Diaz", 0), (5, "Eder", 1), (6, None, None)]


@pytest.fixture(scope="module")
def updates(spark):
    return spark.createDataFrame(
        UPDATES,
        "update_id long, customer_id long, event_ts timestamp, load_ts timestamp, balance decimal(18,2), exited int, channel string",
    )


@pytest.fixture(scope="module")
def contacted(spark):
    return spark.createDataFrame(CONTACTS, "contact_id long, customer_key string, contact_ts timestamp, channel string, outcome string")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, "customer_id long, surname string, exited int")


def test_first_and_last_balance(updates):
    got = feed.balance_change_summary(updates).select("customer_id", "updates", "first_balance", "last_balance", "balance_change")
    same(
        got,
        [
            (1, 2, D("100.00"), None, None),
            (3, 2, D("50.00"), D("20.00"), D("-30.00")),
            (5, 1, D("7.00"), D("7.00"), D("0.00")),
            (99, 1, None, None, None),
        ],
    )


def test_channels_per_month(updates):
    third = 1 / 3
    expected = [(2024, 3, "app", 1, third), (2024, 3, "branch", 1, third), (2024, 3, None, 1, third)]
    assert rows(feed.feed_channel_mix(updates)) == [*expected, (2024, 4, "app", 2, 1.0), (2024, 5, "app", 1, 1.0)]


def test_a_day_late_is_not_yet_late(updates):
    """Change 5 was loaded 1.5 seconds before its own time, which rounds down to -2."""
    same(
        feed.late_update_report(updates),
        [
            (dt.date(2024, 3, 10), 2, 0, 59),
            (dt.date(2024, 3, 31), 1, 0, 86_400),
            (dt.date(2024, 4, 1), 1, 0, -2),
            (dt.date(2024, 4, 15), 1, 1, 90_000),
            (dt.date(2024, 5, 1), 1, 1, 86_400),
        ],
    )


def test_offers_reach_customers_by_exact_key(customers, contacted):
    same(contacts.retention_offer_effect(customers, contacted), [(True, 2, 1, 0.5), (False, 4, 2, 0.5)])


def test_churn_per_contact_outcome(customers, contacted):
    same(
        contacts.contact_outcome_churn(customers, contacted),
        [
            ("phone", "retention_offer", 1, 1, 1.0),
            ("email", "retention_offer", 1, 0, 0.0),
            ("email", "no_answer", 2, 1, 0.5),
            ("phone", None, 1, 1, 1.0),
        ],
    )


def test_contacts_count_for_thirty_days(customers, updates, contacted):
    """Customer 1 was contacted 30 days before leaving, 3 a day too early, 5 at that very time."""
    got = rows(contacts.exits_with_prior_contact(customers, updates, contacted))
    assert got == [(2024, 3, 2, 1, 0.5), (2024, 4, 2, 1, 0.5)]


def test_copies_agree_in_every_column(spark):
    same_row, other = (1, "Abel", None, "Female", None, "North", "2020-01-01"), (2, "Bose", 40, "Male", None, "South", "N/A")
    delivered = [same_row, same_row, same_row, other, (*other[:5], None, other[6]), (3, *other[1:])]
    report = quality.duplicate_customer_report(spark.createDataFrame(delivered, tables.CUSTOMERINFO))
    same(report, [(1, 3, True), (2, 2, False)])


def test_churn_per_card_flag(spark):
    flags = [(1, 1), (1, 0), (0, 0), (0, None), (None, 1), (2, 0)]
    got = {r[0]: tuple(r[1:]) for r in analyses.card_retention_impact(spark.createDataFrame(flags, "has_credit_card int, exited int")).collect()}
    overall = 2 / 6
    assert got == {1: (2, 1, 0.5, 0.5 - overall), 0: (2, 0, 0.0, -overall), None: (1, 1, 1.0, 1 - overall), 2: (1, 0, 0.0, -overall)}


def test_correlation_per_region(spark):
    pairs = [("North", 1, 3), ("North", 2, 2), ("North", 3, 1), ("North", None, 9)]
    pairs += [("north", 1, 5), ("north", 2, 5), ("South", 4, 4), (None, 1, 10), (None, 2, 30), (None, 3, 20), ("West", None, 1)]
    joined = spark.createDataFrame(pairs, "geography string, estimated_salary int, balance int")
    same(
        analyses.salary_balance_corr_by_geography(joined),
        [("North", 3, -1.0), ("north", 2, None), ("South", 1, None), (None, 3, 0.5), ("West", 0, None)],
    )


def test_every_broken_rule_is_listed(spark):
    right = ("No Card", "Inactive Member", "Retain")
    accounts = [
        (1, 300, 1, None, 1, 0, 0, 0, *right),
        (2, 851, 1, None, 1, 0, 0, 0, *right),
        (3, None, 1, None, 1, 1, 1, 1, "Card Holder", "Active Member", "Exit"),
        (4, 299, 1, None, 1, 2, 0, 0, None, *right[1:]),
        (5, 850, 1, None, 1, 0, None, 0, "No Card", None, "retain"),
    ]
    same(
        quality.invalid_account_values(spark.createDataFrame(accounts, tables.BANKCHURN)),
        [(2, "score_out_of_range"), (3, "exited_and_active"), (4, "score_out_of_range"), (4, "bad_flag"), (5, "label_mismatch")],
    )


def test_reasons_of_the_last_closing_day(spark):
    """Customer 1 gave two reasons on one day, 2 none, 3 closed nothing, 4 gave one twice, and 5 stayed."""
    accounts = [(1, D("100.00"), 1), (2, None, 1), (3, D("50.00"), 1), (4, D("10.50"), 1), (5, D("999.00"), 0)]
    first, last = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    closed = [
        (1, 1, first, "service"),
        (2, 1, last, "moved"),
        (3, 1, last, "fees"),
        (3, 1, last, "fees"),
        (4, 2, last, None),
        (5, 3, None, None),
        (6, 4, first, "fees"),
        (7, 4, first, "fees"),
        (8, 5, last, "fees"),
    ]
    report = holdings.churn_reasons(
        spark.createDataFrame(accounts, "customer_id long, balance decimal(18,2), exited int"),
        spark.createDataFrame(closed, "holding_id long, customer_id long, closed_on date, close_reason string"),
    )
    report = report.select("close_reason", "customers", "customer_share", "lost_balance")
    same(report, [("fees", 2, 0.5, D("110.50")), ("moved", 1, 0.25, D("100.00")), (None, 2, 0.5, D("50.00"))])
