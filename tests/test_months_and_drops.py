"""Risk tiers and the warning panel by month, and alerts on fallen balances, on rows made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.operators import drops, months
from churnlens.plans import customers
from churnlens.plans.tables import BankTables
from churnlens.sources.storage import VersionedTable, commit_parts, unsorted_parts
from churnlens.sources.tables import ACCOUNT_UPDATES, PRODUCT_HOLDINGS
from churnlens.streaming import feeds
from tests.compare import assert_same_rows
from tests.test_streaming import Delivery

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def change(number, customer, when, balance=None, tenure=None, products=None, exited=0, loaded=None):
    money = None if balance is None else Decimal(balance)
    return (number, customer, at(when), at(loaded or when), 600, tenure, money, products, 1, 1, exited, "branch")


def test_tiers_hold_until_the_next_change(spark):
    feed = [
        change(1, 1, "2024-01-31T23:59:59", tenure=1, products=1),
        change(2, 1, "2024-04-01T00:00:00", tenure=1, products=1, exited=1),
        change(3, 2, "2024-02-01T00:00:00", tenure=4, products=2),
        change(4, 2, "2024-02-01T00:00:00", tenure=None, products=2),
        change(5, 3, "2024-04-30T12:00:00", tenure=9, products=2),
    ]
    got = months.churn_risk_migration(spark.createDataFrame(feed * 2, ACCOUNT_UPDATES)).collect()
    assert [(str(r.month)[:7], *r[1:]) for r in got] == [
        ("2024-02", "High", "High", 1, 1.0),
        ("2024-03", "High", "High", 1, 1.0),
        ("2024-03", "Medium", "Medium", 1, 1.0),
        ("2024-04", "High", "Exited", 1, 1.0),
        ("2024-04", "Medium", "Medium", 1, 1.0),
    ]
    assert months.churn_risk_migration(spark.createDataFrame([], ACCOUNT_UPDATES)).count() == 0


def test_panel_knows_only_the_past(spark):
    day = dt.date.fromisoformat
    held = [
        (1, 1, "loan", day("2024-01-01"), day("2024-07-01"), None, None),
        (2, 1, "loan", day("2024-04-01"), None, None, None),
        (3, 1, "card", day("2023-01-01"), day("2024-04-01"), None, None),
        (4, 2, "card", day("2023-01-01"), day("2024-07-01"), None, None),
        (5, 3, "card", day("2024-04-02"), None, None, None),
    ]
    feed = [
        change(1, 1, "2024-03-01T00:00:00", balance="5.00"),
        change(2, 1, "2024-03-02T00:00:00", balance="7.00", loaded="2024-04-01T00:00:00"),
        change(3, 2, "2024-02-01T00:00:00", balance="9.00"),
        change(4, 2, "2024-03-01T00:00:00"),
    ]
    talks = [(1, at("2024-01-01T00:00:00"), "complaint"), (1, at("2024-03-31T23:59:59"), None), (1, at("2024-04-01T00:00:00"), None), (2, at("2023-12-31T23:59:59"), "complaint")]
    contacts = spark.createDataFrame(talks, "owner long, contact_ts timestamp, outcome string")
    april = day("2024-04-01")
    got = months.early_warning_panel(
        spark.createDataFrame(held * 2, PRODUCT_HOLDINGS), spark.createDataFrame(feed, ACCOUNT_UPDATES), contacts, april, april
    )
    # A product closed on the first itself is neither open nor closed before.
    assert sorted(tuple(r) for r in got.collect()) == [
        (april, 1, 1, 0, 2, 1, Decimal("5.00"), False),
        (april, 2, 1, 0, 0, 0, None, True),
    ]


def test_panel_of_overlapping_and_incomplete_holdings(spark):
    day = dt.date.fromisoformat
    held = [
        (1, 1, "loan", day("2023-01-01"), day("2024-05-01"), None, None),
        (2, 1, "loan", day("2024-02-10"), day("2024-04-20"), None, None),
        (3, 1, "loan", day("2024-06-01"), None, None, None),
        (4, 2, None, day("2023-01-01"), None, None, None),
        (5, 2, "card", day("2023-01-01"), day("2024-04-02"), None, None),
        (6, 2, "fund", None, day("2024-04-30"), None, None),
        (7, 2, "fund", day("2024-05-02"), day("2024-04-03"), None, None),
        (8, 2, "loan", day("2024-05-01"), day("2024-05-02"), None, None),
        (9, None, "card", day("2023-01-01"), None, None, None),
        (10, 3, None, day("2023-01-01"), None, None, None),
    ]
    feed = [change(1, None, "2024-02-01T00:00:00", balance="3.00"), change(2, 1, "2024-04-01T00:00:00", balance="4.00")]
    contacts = spark.createDataFrame([(None, at("2024-03-01T00:00:00"), None), (1, None, "complaint")], "owner long, contact_ts timestamp, outcome string")
    first, last = day("2024-04-01"), day("2024-06-01")
    panel = months.early_warning_panel(
        spark.createDataFrame(held * 2, PRODUCT_HOLDINGS), spark.createDataFrame(feed * 2, ACCOUNT_UPDATES), contacts, first, last
    )
    assert sorted((r.customer_id or 0, r.month.month, *r[2:]) for r in panel.collect()) == [
        (0, 4, 1, 0, 0, 0, None, False),
        (0, 5, 1, 0, 0, 0, None, False),
        (0, 6, 1, 0, 0, 0, None, False),
        (1, 4, 1, 0, 0, 0, None, False),
        (1, 6, 1, 2, 0, 0, Decimal("4.00"), False),
        (2, 4, 1, 0, 0, 0, None, False),
        (2, 5, 1, 3, 0, 0, None, False),
    ]


def test_panel_rows_multiply_by_month_only_at_the_end(spark, odd_dir):
    t = BankTables(spark, odd_dir)
    contacts = t.contacts.selectExpr("contact_id as owner", "contact_ts", "outcome")
    panel = months.early_warning_panel(t.raw("product_holdings"), t.updates, contacts, *customers.PANEL_MONTHS)
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert plan.count("explode(sequence") == 1
    assert plan.index("explode(sequence") < min(plan.index("Window ["), plan.index("Aggregate ["))


def test_one_month_of_the_panel_is_replaced_alone(spark, odd_dir, scratch):
    root = f"{scratch}/panel"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    both = customers.run_early_warning_panel(spark, odd_dir, root, may, june)
    again = customers.run_early_warning_panel(spark, odd_dir, root, june, june)
    assert both.metrics == {"2024-05-01": 1, "2024-06-01": 1} and again.metrics == {"2024-06-01": 2}
    assert VersionedTable(spark, f"{root}/month=2024-05-01").versions() == [1]
    assert again.table.count() > 0
    assert_same_rows(again.table.collect(), both.table.where("month = '2024-06-01'").collect(), "June")


def test_parts_written_together_are_tables_of_their_own(spark, scratch):
    rows = spark.createDataFrame([("2024-05-01", 1), ("2024-05-01", 2), ("2024-07-01", 3)], "month string, n long")
    paths, versions = commit_parts(rows.withColumn("month", F.col("month").cast("date")), scratch, "month", ["2024-05-01", "2024-06-01", "2024-07-01"])
    assert versions == {"2024-05-01": 1, "2024-06-01": 1, "2024-07-01": 1} and len(paths) == 3
    found = {m: sorted(r.n for r in VersionedTable(spark, f"{scratch}/month={m}").read().collect()) for m in versions}
    assert found == {"2024-05-01": [1, 2], "2024-06-01": [], "2024-07-01": [3]}


def test_parts_are_written_without_sorting_all_rows(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.sql(f"create table unsorted_parts (n long, part string) using parquet partitioned by (part) location '{scratch}/t'")
    try:
        with unsorted_parts(spark):
            plan = spark.sql("explain insert into unsorted_parts select id, string(id % 3) from range(9)").first()[0]
    finally:
        spark.sql("drop table unsorted_parts")
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get(name) == before


def test_the_week_before_includes_its_first_instant_but_not_the_present(spark):
    feed = [
        change(1, 1, "2024-03-01T10:30:00", "100.00"),
        change(2, 1, "2024-03-08T10:30:00", "50.00"),
        change(3, 1, "2024-03-08T10:30:01", "25.01"),
        change(4, 2, "2024-03-01T10:30:00", "100.00"),
        change(5, 2, "2024-03-01T10:30:00", "10.00"),
        change(6, 2, "2024-03-01T10:59:59", "50.01"),
        change(7, 2, "2024-03-02T00:00:00"),
        change(8, 2, "2024-03-08T10:15:00", "0.00"),
        change(9, 3, "2024-03-01T10:00:00", "-8.00"),
        change(10, 3, "2024-03-01T11:00:00", "-9.00"),
    ]
    got = drops.balance_drops(spark.createDataFrame(feed * 2, ACCOUNT_UPDATES)).collect()
    assert sorted((r.update_id, r.peak_balance) for r in got) == [(2, Decimal("100.00")), (8, Decimal("100.00"))]


def test_changes_a_week_apart_are_looked_at_together(spark):
    feed = [
        change(1, 1, "2024-03-07T10:30:00", "1.00"),
        change(2, 1, "2024-03-14T10:30:00", "2.00"),
        change(3, 1, "2024-03-21T10:30:00", "3.00"),
        change(4, 1, "2024-06-14T10:30:00", "4.00"),
        change(5, 2, "2024-03-14T10:30:00", "5.00"),
        change(6, None, "2024-03-14T10:30:00", "6.00"),
    ]
    history = spark.createDataFrame(feed, ACCOUNT_UPDATES).select(*drops.BALANCE_CHANGE)
    around = drops.changes_around(history, history.where("update_id in (2, 6)"))
    assert sorted(r.update_id for r in around.collect()) == [1, 2, 3]
    # The weeks to look at go straight into the join; grouping them first would hold them all in memory.
    plan = around._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate [")


def test_alerts_do_not_depend_on_arrival(spark, odd_dir, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    delivery = Delivery(odd_dir, "account_updates", src, 5, shuffle_seed=11)
    delivery.send(3)
    run = feeds.run_stream_balance_drop_alerts(spark, src, root, max_files_per_trigger=1)
    early = {r.update_id: r.peak_balance for r in feeds.balance_alerts_table(spark, run).read().collect()}
    delivery.send()
    run = feeds.run_stream_balance_drop_alerts(spark, src, root, max_files_per_trigger=1)
    alerts = feeds.balance_alerts_table(spark, run)
    final = alerts.read().collect()
    assert_same_rows(final, drops.balance_drops(BankTables(spark, odd_dir).updates).collect(), "alerts")
    peaks = {r.update_id: r.peak_balance for r in final}
    assert early and all(peaks[u] >= p for u, p in early.items())
    assert len(alerts.versions()) == 5
