"""Account histories, product holdings and contact keys on rows made up for the tests, and a layered table's commits."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from churnlens.operators import contacts, history, holdings, portraits
from churnlens.plans import customers
from churnlens.sources.layers import LayeredTable
from churnlens.sources.tables import ACCOUNT_UPDATES, BANKCHURN, CRM_CONTACTS, CUSTOMERINFO, PRODUCT_HOLDINGS
from tests.compare import assert_same_rows


def at(minute):
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def change(update_id, customer, minute, balance, load=0, products=1):
    return (update_id, customer, at(minute), at(minute + load), 600, 3, Decimal(balance) if balance is not None else None, products, 1, 1, 0, "online")


def delivered(spark, folder, rows):
    spark.createDataFrame(rows, ACCOUNT_UPDATES).write.parquet(f"{folder}/account_updates.parquet")
    return folder


def periods(table):
    return sorted((r.customer_id, r.valid_from, r.valid_to, r.balance) for r in table.collect())


def test_late_change_splits_a_repeated_state(spark, scratch):
    root = f"{scratch}/history"
    first = [change(1, 7, 10, 5), change(2, 7, 20, 5), change(3, 7, 30, None), change(3, 7, 30, None)]
    got = customers.run_account_history(spark, delivered(spark, f"{scratch}/a", first), root)
    assert periods(got.table) == [(7, at(10), at(30), 5), (7, at(30), None, None)]
    # The late change ends the first period early, and the change at 20 now brings the old state back.
    late = [change(4, 7, 15, 9, load=500), change(5, 8, 1, 1), change(6, 7, 30, None, load=9)]
    got = customers.run_account_history(spark, delivered(spark, f"{scratch}/b", late), root)
    assert periods(got.table) == [(7, at(10), at(15), 5), (7, at(15), at(20), 9), (7, at(20), at(30), 5), (7, at(30), None, None), (8, at(1), None, 1)]
    written = customers.history_table(spark, root).changes.read(2).collect()
    assert sorted((r.customer_id, r.event_ts) for r in written) == [(7, at(10)), (7, at(15)), (7, at(20)), (7, at(30)), (8, at(1))]
    again = customers.run_account_history(spark, f"{scratch}/a", root)
    assert periods(again.table) == periods(got.table)
    assert customers.history_table(spark, root).changes.read(3).count() == 0


def test_deliveries_in_any_order_give_one_history(spark, odd_dir, scratch):
    feed = spark.read.parquet(f"{odd_dir}/account_updates.parquet").collect()
    random.Random(3).shuffle(feed)
    cut = len(feed) // 3
    folders = [delivered(spark, f"{scratch}/{i}", feed[i * cut : (i + 1) * cut if i < 2 else None]) for i in range(3)]
    whole = customers.account_history(spark, odd_dir).collect()
    for order in ([0, 1, 2], [2, 0, 1]):
        root = f"{scratch}/history-{order[0]}"
        for i in order:
            got = customers.run_account_history(spark, folders[i], root).table
        assert_same_rows(got.collect(), whole, f"order {order}")


def test_a_busy_account_is_cut_into_stretches(spark, scratch):
    pick = random.Random(1)
    rows = [change(i, 1 if i % 10 else i, i, pick.randrange(2)) for i in range(1, 2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        timeline = history.counting_changes(spark.createDataFrame(rows, ACCOUNT_UPDATES))
        history.in_stretches(timeline).write.parquet(f"{scratch}/stretches")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stretches = spark.read.parquet(f"{scratch}/stretches")
    assert stretches.where("customer_id = 1").select("stretch").distinct().count() > 4
    own = sorted((r[2], r[6]) for r in rows if r[1] == 1)
    starts = [own[0]] + [b for a, b in zip(own, own[1:]) if a[1] != b[1]]
    expected = [(1, a, b, v) for (a, v), b in zip(starts, [t for t, _ in starts[1:]] + [None])]
    assert periods(history.history_periods(history.with_periods(stretches)).where("customer_id = 1")) == expected


def held(spark, *rows):
    """Holdings from (customer, product, opened, closed); every row is delivered twice."""
    full = [(i, c, p, day(a), day(b), None, None) for i, (c, p, a, b) in enumerate(rows)]
    return spark.createDataFrame(full * 2, PRODUCT_HOLDINGS)


def test_movement_lists_quiet_months_and_ignores_swaps(spark):
    frame = held(
        spark,
        (1, "loan", "2024-01-01", "2024-03-10"), (1, "card", "2024-03-10", None),
        (2, "card", "2024-01-20", "2024-02-01"), (3, "card", "2024-02-01", "2024-02-29"),
        (4, "card", "2024-04-05", "2024-04-05"), (5, "card", "2024-01-31", "2024-02-02"), (5, "loan", "2024-05-01", None),
        (6, "card", "2024-01-01", "2024-02-20"), (6, "loan", "2024-02-10", "2024-03-02"),
    )
    got = [tuple(r) for r in holdings.customer_movement_by_month(frame).collect()]
    assert got == [
        (day("2024-01-01"), 2, 0, 2, 4, 0.0),
        (day("2024-02-01"), 4, 2, 0, 2, 0.5),
        (day("2024-03-01"), 2, 1, 0, 1, 0.5),
        (day("2024-04-01"), 1, 0, 1, 2, 0.0),
        (day("2024-05-01"), 2, 0, 0, 2, 0.0),
    ]
    assert all(a[4] == b[1] and a[1] - a[2] + a[3] == a[4] for a, b in zip(got, got[1:]))
    assert holdings.customer_movement_by_month(held(spark).limit(0)).count() == 0


def test_products_that_only_touch_are_not_used_together(spark):
    frame = held(
        spark,
        (1, "card", "2024-01-01", "2024-02-01"), (1, "loan", "2024-02-01", None),
        (2, "card", "2024-01-01", "2024-02-02"), (2, "loan", "2024-02-01", None),
        (3, "card", "2024-01-01", None), (3, "card", "2024-01-05", "2024-01-06"), (3, "loan", "2024-03-01", "2024-03-02"),
        (4, "fund", "2024-01-01", "2024-01-01"), (4, "card", "2023-01-01", None),
    )
    got = [tuple(r) for r in holdings.product_affinity(frame).collect()]
    assert got == [("card", "loan", 2, 2 / 4, (2 / 4) / (3 / 4)), ("loan", "card", 2, 2 / 3, (2 / 3) / (4 / 4))]


def test_affinity_of_repeated_and_incomplete_holdings(spark):
    frame = held(
        spark,
        (1, "card", "2024-01-01", None), (1, "loan", "2024-02-01", None), (1, "loan", "2024-02-01", "2024-02-03"),
        (2, "card", None, None), (2, "loan", "2024-01-01", None), (2, None, "2024-01-01", None),
        (None, "card", "2024-01-01", None), (None, "loan", "2024-01-01", None),
        (3, "card", "2024-03-01", "2024-02-01"), (3, "loan", "2024-01-01", None),
    )
    affinity = holdings.product_affinity(frame)
    # Holdings without a customer count as one holder; those without a first day have a holder but no overlap.
    assert [tuple(r) for r in affinity.collect()] == [
        ("card", "loan", 1, 1 / 3, (1 / 3) / (4 / 4)), ("loan", "card", 1, 1 / 4, (1 / 4) / (3 / 4)),
    ]
    assert "Join" not in affinity._jdf.queryExecution().optimizedPlan().toString()
    assert holdings.product_affinity(frame.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [0, 100])
def test_offers_with_ties_and_full_baskets(spark, limit):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "a"), (3, "c"), (4, "b"), (5, "a"), (5, "a")]
    frame = held(spark, *[(c, p, "2024-01-01", None) for c, p in rows], (4, "c", "2023-01-01", "2024-01-01"), (6, "b", "2023-01-01", "2023-05-01"))
    got = {r.customer_id: tuple(r)[1:] for r in holdings.cross_sell_offers(frame, limit).collect()}
    # a is held by 1, 2, 3, 5; b by 1, 2, 4; c by 1, 3. Customer 1 holds everything, 6 nothing any more.
    assert got == {2: ("c", 0.5, "a"), 3: ("b", 0.5, "a"), 4: ("a", 2 / 3, "b"), 5: ("b", 0.5, "a")}


def test_contact_keys_of_every_status_and_a_second_run(spark):
    people = [(1, "Le?ón"), (2, None), (3, "de_la Cruz"), (4, " Ng ")]
    frame = spark.createDataFrame([(i, s, 30, None, None, None, None) for i, s in people], CUSTOMERINFO)
    keys = {
        10: ("1_León", "valid", "1_León"), 11: ("1_LE?ÓN ", "repaired", "1_León"), 12: ("1_Leon", "name_differs", None),
        13: (None, "missing", None), 14: ("León", "unknown_customer", None), 15: ("01_León", "unknown_customer", None),
        16: ("9_León", "unknown_customer", None), 17: ("2_", "name_differs", None), 18: ("3_DE_LA CRUZ", "repaired", "3_de_la Cruz"),
        19: ("4_Ng", "repaired", "4_ Ng "), 20: ("_León", "unknown_customer", None),
    }
    partner = spark.createDataFrame([(i, k, at(0), "phone", None, None) for i, (k, *_) in keys.items()], CRM_CONTACTS)
    got = contacts.repair_contact_keys(frame, partner)
    assert {r.contact_id: (r.customer_key, r.status, r.repaired_key) for r in got.collect()} == keys
    usable = got.where("repaired_key is not null").drop("customer_key", "status").withColumnRenamed("repaired_key", "customer_key")
    assert {r.status for r in contacts.repair_contact_keys(frame, usable.select(*partner.columns)).collect()} == {"valid"}


def test_product_count_that_fell_and_rose_again(spark):
    counts = {1: [2, 1, 3], 2: [1, 2, None, 2], 3: [3, None, 2], 4: [1]}
    rows = [change(c * 10 + i, c, i, 0, products=n) for c, own in counts.items() for i, n in enumerate(own)]
    rows += [change(90, 5, 1, 0, products=2), change(91, 5, 1, 0, products=1), change(92, 6, 1, 0, products=1, load=2), change(93, 6, 1, 0, products=2)]
    random.Random(2).shuffle(rows)
    accounts = spark.createDataFrame([(c, *[None] * 6, c % 2, *[None] * 3) for c in range(1, 8)], BANKCHURN)
    got = portraits.product_change_churn(accounts, spark.createDataFrame(rows * 2, ACCOUNT_UPDATES)).collect()
    assert {tuple(r) for r in got} == {(True, 4, 3, 3 / 4), (False, 3, 1, 1 / 3)}


def test_contacts_at_the_cutoff_do_not_count(spark):
    accounts = spark.createDataFrame([(c, *[None] * 6, c % 2, *[None] * 3) for c in (1, 2, 3)], BANKCHURN)
    reached = spark.createDataFrame([(1, at(-2880)), (1, at(0)), (2, at(-2879)), (None, at(-5))], "owner long, contact_ts timestamp")
    got = portraits.churn_after_contact(accounts, reached, at(0)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 0, 0.0), (2, 1, 1, 1.0), (None, 1, 1, 1.0)]


def test_layers_replace_rows_and_compact(spark, scratch):
    schema = StructType.fromDDL("k long, v string")
    table = LayeredTable(spark, os.path.join(scratch, "t"), ["k"], schema, compact_after=2)
    assert table.read().count() == 0
    for version, rows in enumerate([[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]], 1):
        table.commit(spark.createDataFrame(rows, schema), version)
    assert table.layers() == (3, [4])
    assert {tuple(r) for r in table.read().collect()} == {(1, "d"), (2, None), (3, "c")}
    assert {tuple(r) for r in table.read(2).collect()} == {(1, "a"), (2, None)}
    table.commit(spark.createDataFrame([(1, "d")], schema), 4)
    assert {tuple(r) for r in table.read().collect()} == {(1, "d"), (2, None), (3, "c")}
