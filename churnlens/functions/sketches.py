"""Mergeable distinct-count sketches.

``hll_sketch_agg`` keeps a compact binary HLL sketch per group (lgConfigK=14
gives a relative standard error of about 0.8%), so memory per group is fixed
whatever the data size, and sketches merge across partitions. Unlike
``approx_count_distinct`` at a tight error bound, it does not generate one
code field per register. The sketch accepts integers, longs and strings;
other types are hashed through their exact string form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_LG_K = 14


def sketchable(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(column)
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return F.col(column).cast("int")
    return F.col(column).cast("string")


def approx_distinct(value: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``value``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
