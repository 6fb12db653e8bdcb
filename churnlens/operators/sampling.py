"""Exact-size stratified sampling without sorting a whole stratum in one task.

Every row gets a 64-bit pseudo-random key from a seeded hash of its id, so the
sample is repeatable and each row of a stratum is equally likely. A stratum of
``n`` rows keeps the ``ceil(fraction * n)`` rows with the smallest keys. To
find that cut without ranking a large stratum in one task, the keys are first
counted per (stratum, key bucket) - a small aggregate of at most
``2**bucket_bits`` rows per stratum - and a running sum over those counts
finds the bucket holding the cut. One more pass keeps the rows of earlier
buckets and the first rows of the boundary bucket; ranking happens only
inside buckets, each a bounded slice of its stratum.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame,
    strata: str,
    key: str,
    fraction: float = 0.01,
    seed: int = 42,
    bucket_bits: int = 14,
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` distinct rows from each stratum of ``n`` rows.

    ``key`` must identify a row; ties of the hash are broken by it.
    """
    # ceil(fraction * n) in integer arithmetic, fraction read as the decimal it is written as
    exact = Fraction(str(fraction))
    num, den = exact.numerator, exact.denominator
    keyed = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed))).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bucket_bits)
    )
    # NULL-safe stratum key for joins: a NULL stratum is its own group
    keyed = keyed.withColumn("_s", F.struct(F.col(strata).alias("v")))
    hist = keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    in_stratum = Window.partitionBy("_s")
    running = Window.partitionBy("_s").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = (
        hist.withColumn("_n", F.sum("_cnt").over(in_stratum))
        .withColumn("_upto", F.sum("_cnt").over(running))
        .withColumn("_take", F.call_function("div", F.col("_n") * num + (den - 1), F.lit(den)))
        .withColumn("_before", F.col("_upto") - F.col("_cnt"))
    )
    # per (stratum, bucket): keep it whole, keep its first _need rows, or drop it
    decision = hist.where(F.col("_before") < F.col("_take")).select(
        "_s",
        "_b",
        F.when(F.col("_upto") > F.col("_take"), F.col("_take") - F.col("_before")).alias("_need"),
    )
    # every bucket holds about n / 2**bucket_bits rows, so ranking inside a bucket is bounded
    in_bucket = Window.partitionBy("_s", "_b").orderBy("_h", key)
    chosen = (
        keyed.join(decision, ["_s", "_b"], "inner")
        .withColumn("_r", F.row_number().over(in_bucket))
        .where(F.col("_need").isNull() | (F.col("_r") <= F.col("_need")))
    )
    return chosen.select(*df.columns)
