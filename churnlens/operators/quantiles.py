"""Percentiles and interquartile outliers without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of the group in one
aggregation buffer, which does not scale to a large table. The exact method
here counts the values in equal ranges, moves into the range that holds the
wanted rank and repeats until one value is left. Every pass is one grouped
count, and at most ``RANGES`` counts reach the driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RANGES = 1 << 15


def _value_at_rank(units: DataFrame, rank: int, low: int, high: int) -> int:
    """The value at 0-based ``rank`` of the whole numbers ``unit``, which all lie in [low, high]."""
    while low < high:
        width = (high - low) // RANGES + 1
        part = F.expr(f"(unit - {low}L) div {width}L").alias("part")
        counts = units.where(F.col("unit").between(low, high)).groupBy(part).count()
        for part, n in sorted(tuple(r) for r in counts.collect()):
            if rank < n:
                break
            rank -= n
        low += part * width
        high = min(low + width - 1, high)
    return low


def exact_percentiles(values: DataFrame, col: str, ps: list[float]) -> dict[float, Decimal | None]:
    """Percentiles of the non-NULL values of ``col``, a decimal or whole number, by linear interpolation.

    The p-th percentile is the value at position ``p * (n - 1)`` of the
    ascending values, counting from 0, interpolated between its neighbours.
    Returns ``{p: value}``; values are ``None`` when there are no values.
    """
    kind = values.schema[col].dataType
    scale = kind.scale if isinstance(kind, DecimalType) else 0
    units = values.select((F.col(col) * 10**scale).cast("long").alias("unit")).where("unit is not null")
    n, least, most = units.agg(F.count("unit"), F.min("unit"), F.max("unit")).first()
    if n == 0:
        return {p: None for p in ps}
    result = {}
    for p in ps:
        pos = Decimal(str(p)) * (n - 1)
        rank = math.floor(pos)
        value = following = _value_at_rank(units, rank, least, most)
        if pos > rank:
            up_to, above = units.agg(
                F.count_if(F.col("unit") <= value), F.min(F.when(F.col("unit") > value, F.col("unit")))
            ).first()
            following = value if up_to > rank + 1 else above
        result[p] = (value + (pos - rank) * (following - value)).scaleb(-scale)
    return result


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies strictly outside the exact interquartile fences."""
    q = exact_percentiles(df, col, [0.25, 0.75])
    if q[0.25] is None:
        return df.where(F.lit(False))
    q1, q3 = q[0.25], q[0.75]
    spread = Decimal(str(k)) * (q3 - q1)
    low, high = q1 - spread, q3 + spread
    return df.where((F.col(col) < F.lit(low)) | (F.col(col) > F.lit(high)))


def iqr_outliers_approx(df: DataFrame, col: str, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Rows outside the fences of approximate quartiles (rank error at most n/accuracy).

    The two quartiles are scalars computed by one aggregation with a
    fixed-size sketch per partition; the rows are then filtered against
    literal fences.
    """
    q = df.agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("q")).first()["q"]
    if q is None or q[0] is None:
        return df.where(F.lit(False))
    q1, q3 = Decimal(q[0]), Decimal(q[1])
    spread = Decimal(str(k)) * (q3 - q1)
    return df.where((F.col(col) < F.lit(q1 - spread)) | (F.col(col) > F.lit(q3 + spread)))
