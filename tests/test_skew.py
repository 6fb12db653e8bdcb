"""A change feed where one customer holds a third of all rows, checked against pandas.

The feed is made up for the test: customer 1 is the hot account, event times
collide, load times collide, and some records are delivered twice.
"""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from churnlens.functions import utc_date
from churnlens.operators import feed
from churnlens.sources.tables import ACCOUNT_UPDATES, BANKCHURN
from tests.compare import assert_same_rows

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up_feed(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 1 if i % 3 == 0 else rng.randint(2, 400)
        event = BASE + dt.timedelta(hours=rng.randint(0, 2000))
        load = event + dt.timedelta(hours=rng.choice([0, 1, 30, 500]))
        rows.append(
            (
                10_000 + i,
                cust,
                event,
                load,
                rng.choice([None, 250, 600, 700]),
                rng.randint(0, 10),
                Decimal(rng.randint(0, 200_000)) / 100,
                rng.randint(1, 4),
                rng.choice([0, 1, 2, None]),
                rng.choice([0, 1]),
                rng.choice([0, 1, None]),
                rng.choice(["branch", "online", "batch_correction"]),
            )
        )
    rows += rng.sample(rows, n // 20)  # repeated deliveries
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = made_up_feed()
    df = spark.createDataFrame(rows, ACCOUNT_UPDATES).repartition(7)
    pdf = pd.DataFrame(rows, columns=[f.name for f in ACCOUNT_UPDATES.fields])
    return df, pdf


def test_hot_customer_latest_state(skewed):
    df, pdf = skewed
    want = (
        pdf.drop_duplicates("update_id")
        .sort_values(["event_ts", "load_ts", "update_id"])
        .groupby("customer_id")
        .tail(1)
    )
    cols = feed.STATE_OUTPUT
    got = feed.latest_account_state(df).select(*cols).collect()
    expected = [tuple(None if pd.isna(v) else v for v in r) for r in want[cols].itertuples(index=False)]
    expected = [tuple(int(v) if isinstance(v, float) else v for v in r) for r in expected]
    assert_same_rows(got, expected, "latest")
    hot = [r for r in got if r.customer_id == 1]
    assert len(hot) == 1


def test_hot_customer_first_exits(skewed):
    df, pdf = skewed
    exits = pdf[pdf["exited"] == 1].groupby("customer_id")["event_ts"].min()
    months = exits.map(lambda t: (t.year, t.month)).value_counts()
    got = {(r.exit_year, r.exit_month): r.exited_customers for r in feed.exits_by_month(df).collect()}
    assert got == dict(months)


def test_hot_customer_validation(spark, skewed):
    df, pdf = skewed
    accounts = spark.createDataFrame([(c,) + (None,) * 10 for c in range(1, 300)], BANKCHURN)
    got = {r.update_id: r.reason for r in feed.validate_account_updates(df, accounts).collect()}
    uniq = pdf.drop_duplicates("update_id")
    assert len(got) == len(uniq)
    for r in uniq.itertuples(index=False):
        flags = [r.has_credit_card, r.is_active_member, r.exited]
        if r.customer_id >= 300:
            reason = "unknown_customer"
        elif pd.isna(r.exited):
            reason = "exited_missing"
        elif any(not pd.isna(f) and f not in (0, 1) for f in flags):
            reason = "bad_flag"
        elif not pd.isna(r.credit_score) and not 300 <= r.credit_score <= 850:
            reason = "score_out_of_range"
        else:
            reason = None
        assert got[r.update_id] == reason, r


def test_hot_customer_daily_counts(skewed):
    df, pdf = skewed
    uniq = pdf.drop_duplicates("update_id").copy()
    uniq["day"] = uniq["event_ts"].map(lambda t: t.astimezone(dt.timezone.utc).date())
    want = uniq.groupby("day").agg(
        updates=("update_id", "size"), customers=("customer_id", "nunique"), exits=("exited", lambda s: int((s == 1).sum()))
    )
    got = {r.event_date: (r.updates, r.customers, r.exit_updates) for r in feed.daily_update_counts(df).collect()}
    assert got == {d: tuple(int(x) for x in v) for d, v in want.iterrows()}
    assert df.select(utc_date("event_ts")).distinct().count() == len(want)


def test_hot_contact_key_join(spark):
    from churnlens.operators.contacts import customer_key_join
    from churnlens.sources.tables import CRM_CONTACTS, CUSTOMERINFO

    rng = random.Random(3)
    # made-up customers and contacts: one key holds a third of the contacts
    customers = [(c, f"Name{c % 17}", 40, "Female", None, "North", "2020-1-1") for c in range(1, 200)]
    contacts = []
    for i in range(1500):
        cust = 1 if i % 3 == 0 else rng.randint(1, 260)
        key = None if i % 97 == 0 else f"{cust}_Name{cust % 17}"
        contacts.append((i, key, BASE + dt.timedelta(minutes=i), "phone", "info_given", None))
    c = spark.createDataFrame(customers, CUSTOMERINFO)
    k = spark.createDataFrame(contacts, CRM_CONTACTS)
    got = customer_key_join(c, k).select("customer_id", "contact_id").collect()
    cp = pd.DataFrame({"customer_id": [r[0] for r in customers]})
    cp["customer_key"] = cp["customer_id"].map(lambda x: f"{x}_Name{x % 17}")
    kp = pd.DataFrame({"contact_id": [r[0] for r in contacts], "customer_key": [r[1] for r in contacts]}).dropna()
    merged = cp.merge(kp, on="customer_key", how="left")
    want = [(int(a), None if pd.isna(b) else int(b)) for a, b in zip(merged["customer_id"], merged["contact_id"])]
    assert_same_rows(got, want, "contacts")
