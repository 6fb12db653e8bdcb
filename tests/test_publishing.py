"""Nothing wrong is published, and a finished run can take its own folders away."""

import os

import pytest
from pyspark.errors import AnalysisException

from churnlens.operators import cleaning
from churnlens.plans import jobs
from churnlens.sources.storage import removed_afterwards, shared_root, work_path, write_snapshot
from tests import fixtures


def local(path):
    return path.removeprefix("file:")


@pytest.fixture()
def delivered(spark, scratch):
    fixtures.raw_accounts(spark).write.parquet(f"{scratch}/bankchurn.parquet")
    fixtures.raw_customers(spark).write.parquet(f"{scratch}/customerinfo.parquet")
    return scratch


@pytest.mark.parametrize(
    "job, module, repair, message",
    [
        (jobs.run_clean_accounts, cleaning, "repair_active_flag", "still exited and active"),
        (jobs.run_clean_customers, jobs, "strip_junk", "still contains"),
    ],
)
def test_rows_left_wrong_are_not_published(spark, delivered, monkeypatch, job, module, repair, message):
    assert job(spark, delivered, f"{delivered}/right").table.count() == 9
    monkeypatch.setattr(module, repair, lambda rows: jobs.F.col(rows) if isinstance(rows, str) else rows)
    with pytest.raises(Exception, match=message):
        job(spark, delivered, f"{delivered}/wrong")
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{delivered}/wrong")


def test_only_own_folders_are_removed(spark, scratch):
    before, named = work_path(spark, "before"), f"{scratch}/named"
    write_snapshot(spark.range(3), before)
    with removed_afterwards(spark):
        own, unused = work_path(spark, "own"), work_path(spark, "unused")
        write_snapshot(write_snapshot(spark.range(3), own), named)
        assert os.path.isdir(local(own))
    assert not os.path.exists(local(own)) and not os.path.exists(local(unused))
    assert spark.read.parquet(before).count() == spark.read.parquet(named).count() == 3
    assert os.path.isdir(local(shared_root(spark)))


def test_folders_of_a_failed_run_stay(spark):
    with pytest.raises(ValueError), removed_afterwards(spark):
        own = work_path(spark, "own")
        write_snapshot(spark.range(3), own)
        raise ValueError
    assert spark.read.parquet(own).count() == 3
