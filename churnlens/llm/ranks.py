"""Places of rows in an order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.storage import work_path, write_snapshot


def with_ranks(spark: SparkSession, rows: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``rank``, each one's place from 0 in ``order`` within its group, and ``total``, the group's size.

    All rows are sorted by ranges, so a large group is spread over many tasks.
    The sorted rows are written once, which fixes their places. A row's rank
    then follows from its place and the number of its group's rows in earlier
    ranges. Null is a group of its own. Rows that tie in ``order`` take
    neighbouring ranks.
    """
    keys = [F.asc_nulls_first(g) for g in groups]
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = write_snapshot(placed.withColumn("place", F.monotonically_increasing_id()), work_path(spark, "ordered-rows"))
    placed = placed.withColumn("range", F.shiftright("place", 33))

    runs = placed.groupBy(*groups, "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(*groups)
    before = F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        *[F.col(g).alias(f"run_{g}") for g in groups],
        F.col("range").alias("run_range"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("total"),
    )
    same = F.col("range") == F.col("run_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"run_{g}"))
    ranked = placed.join(runs, same).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.select(*rows.columns, "rank", "total")
