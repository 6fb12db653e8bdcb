"""Streaming jobs end where the batch queries end, whatever the batching and restarts."""

import os

import pyarrow.parquet as pq

from churnlens.operators import analyses, feed
from churnlens.plans.tables import BankTables
from churnlens.streaming import feeds
from tests.compare import assert_same_rows


class Delivery:
    """Table ``name`` cut into ``parts`` files, in ``load_ts`` arrival order when present,
    written into a stream folder a few files at a time."""

    def __init__(self, src_dir, name, out_dir, parts, shuffle_seed=None):
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if shuffle_seed is not None:
            import numpy as np

            table = table.take(np.random.default_rng(shuffle_seed).permutation(table.num_rows))
        elif "load_ts" in table.column_names:
            table = table.sort_by("load_ts")
        size = -(-table.num_rows // parts)
        self.slices = [table.slice(i * size, size) for i in range(parts)]
        self.folder = os.path.join(out_dir, f"{name}.parquet")
        os.makedirs(self.folder)
        self.sent = 0

    def send(self, count=None):
        end = len(self.slices) if count is None else self.sent + count
        for i in range(self.sent, end):
            pq.write_table(self.slices[i], os.path.join(self.folder, f"part-{i:03d}.parquet"))
        self.sent = end


def test_latest_state_survives_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    delivery = Delivery(small_dir, "account_updates", src, 6)
    delivery.send(3)
    root = os.path.join(scratch, "run")
    feeds.run_stream_latest_account_state(spark, src, root, max_files_per_trigger=1)
    delivery.send()
    run = feeds.run_stream_latest_account_state(spark, src, root, max_files_per_trigger=2)
    got = feeds.latest_state_table(spark, run).read().collect()
    want = feed.latest_account_state(BankTables(spark, small_dir).updates).collect()
    assert_same_rows(got, want, "latest state")
    table = feeds.latest_state_table(spark, run)
    assert len(table.versions()) >= 4
    first = {r.customer_id for r in spark.read.parquet(delivery.folder + "/part-000.parquet").collect()}
    assert table.changes.read(1).count() == len(first)


def test_daily_counts_survive_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "src")
    delivery = Delivery(small_dir, "account_updates", src, 5)
    delivery.send(2)
    root = os.path.join(scratch, "run")
    feeds.run_stream_daily_update_counts(spark, src, root, max_files_per_trigger=1)
    delivery.send()
    run = feeds.run_stream_daily_update_counts(spark, src, root, max_files_per_trigger=1)
    got = feeds.daily_counts_table(spark, run).collect()
    want = feed.daily_update_counts(BankTables(spark, small_dir).updates).collect()
    assert_same_rows(got, want, "daily counts")


def test_joiners_stream_equals_batch(spark, odd_dir, scratch):
    src = os.path.join(scratch, "src")
    delivery = Delivery(odd_dir, "customerinfo", src, 4)
    delivery.send(1)
    root = os.path.join(scratch, "run")
    feeds.run_stream_joiners_by_month(spark, src, root, max_files_per_trigger=1)
    delivery.send()
    run = feeds.run_stream_joiners_by_month(spark, src, root)
    got = run.table(spark, "months").read().collect()
    want = analyses.joiners_by_month(BankTables(spark, odd_dir).customers).collect()
    assert_same_rows(got, want, "joiners")


def test_replayed_version_is_idempotent(spark, scratch):
    from churnlens.sources.storage import VersionedTable

    t = VersionedTable(spark, os.path.join(scratch, "t"))
    t.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 1)
    change = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    t.upsert(change, ["k"], 2)
    t.upsert(change, ["k"], 2)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert t.versions() == [1, 2]
    assert sorted(tuple(r) for r in t.read(1).collect()) == [(1, "a"), (2, "b")]


def test_latest_state_ignores_arrival_order(spark, odd_dir, scratch):
    src = os.path.join(scratch, "src")
    delivery = Delivery(odd_dir, "account_updates", src, 7, shuffle_seed=3)
    delivery.send(4)
    root = os.path.join(scratch, "run")
    feeds.run_stream_latest_account_state(spark, src, root, max_files_per_trigger=3)
    delivery.send()
    run = feeds.run_stream_latest_account_state(spark, src, root, max_files_per_trigger=1)
    got = feeds.latest_state_table(spark, run).read().collect()
    want = feed.latest_account_state(BankTables(spark, odd_dir).updates).collect()
    assert_same_rows(got, want, "latest state, shuffled arrival")


def test_daily_counts_ignore_arrival_order(spark, odd_dir, scratch):
    src = os.path.join(scratch, "src")
    delivery = Delivery(odd_dir, "account_updates", src, 4, shuffle_seed=5)
    delivery.send(3)
    root = os.path.join(scratch, "run")
    feeds.run_stream_daily_update_counts(spark, src, root, max_files_per_trigger=2)
    delivery.send()
    run = feeds.run_stream_daily_update_counts(spark, src, root)
    got = feeds.daily_counts_table(spark, run).collect()
    want = feed.daily_update_counts(BankTables(spark, odd_dir).updates).collect()
    assert_same_rows(got, want, "daily counts, shuffled arrival")
