"""Reconciliation, erasure and sales by contact on rows made up for the tests."""

import datetime as dt

from churnlens.operators import records
from churnlens.plans import records as jobs
from churnlens.sources.tables import BANKCHURN, CRM_CONTACTS, PRODUCT_HOLDINGS, read_table
from tests.compare import assert_same_rows


def day(text):
    return dt.date.fromisoformat(text) if text else None


def accounts(spark, rows):
    return spark.createDataFrame([(c, 600, 1, None, n, 1, 0, left, None, None, None) for c, left, n in rows], BANKCHURN)


def held(spark, rows):
    full = [(i, c, p, day(a), day(b), None, None) for i, (c, p, a, b) in enumerate(rows)]
    return spark.createDataFrame(full * 2, PRODUCT_HOLDINGS)


def test_every_finding_and_a_product_held_twice(spark):
    bank = accounts(spark, [(1, 0, 1), (2, 0, 2), (3, 1, 4), (4, 1, 4), (5, 0, 0), (6, 0, None), (8, 0, 1)])
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (3, "a", None), (4, "a", "2024-02-01"), (5, "b", "2024-02-01"), (6, "b", None), (7, "b", None)]
    got = records.reconcile_accounts_with_holdings(bank, held(spark, [(c, p, "2024-01-01", b) for c, p, b in rows]))
    assert {r.customer_id: (r.finding, r.open_products) for r in got.collect()} == {
        1: (None, 1), 2: ("count_differs", 1), 3: ("left_but_open", 1), 4: (None, 0),
        5: ("stays_without_product", 0), 6: ("count_differs", 1), 7: ("no_account", 1), 8: ("no_holdings", 0),
    }


def test_only_the_latest_contact_sells(spark):
    calls = [(1, "7_A", "2024-03-01T09:00", "phone"), (2, "7_B", "2024-03-01T10:00", "email"), (3, "7_C", "2024-05-01T23:59", None), (4, None, "2024-03-01T00:00", "phone"), (5, "x7_A", "2024-03-01T00:00", "phone")]
    contacts = spark.createDataFrame([(i, k, dt.datetime.fromisoformat(t), c, None, None) for i, k, t, c in calls], CRM_CONTACTS)
    opened = ["2024-02-29", "2024-03-01", "2024-03-31", "2024-04-01", "2024-05-01"]
    got = records.product_sales_by_contact(contacts, held(spark, [(7, "a", d, None) for d in opened]))
    assert {tuple(r) for r in got.collect()} == {("phone", None, 3, 0, 0, 0.0), ("email", None, 1, 1, 2, 1.0), (None, None, 1, 1, 1, 1.0)}


def test_erased_tables_add_up_and_a_second_run_finds_nobody(spark, odd_dir, scratch):
    last_day = dt.date(2024, 6, 30)
    first = jobs.run_erase_former_customers(spark, odd_dir, f"{scratch}/first", last_day)
    gone = {r.customer_id for r in first.table.collect()}
    assert gone and first.metrics["customers"] == len(gone)
    for name in jobs.CUSTOMER_TABLES:
        delivered = read_table(spark, odd_dir, name)
        kept = read_table(spark, f"{scratch}/first/tables", name)
        owner = records.record_owner(delivered)
        assert_same_rows(kept.collect(), delivered.where(owner.isNull() | ~owner.isin(*gone)).collect(), name)
    assert jobs.run_erase_former_customers(spark, f"{scratch}/first/tables", f"{scratch}/second", last_day).table.count() == 0
