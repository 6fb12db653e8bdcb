"""Audits and data profiles of the raw tables.

Audits list the rows a cleaning step would change; run on the clean tables
they return nothing. Profiles summarise every column in one aggregation pass
per table and then unpivot the single result row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import flag_label, parse_join_date
from churnlens.functions.sketches import approx_distinct, sketchable
from churnlens.functions.segments import LABEL_RULES
from churnlens.operators.cleaning import active_conflict

# A surname with junk holds a character outside a-z, A-Z and space.
SURNAME_OUTSIDE_LETTERS = "[^a-zA-Z ]"


def audit_surname(customers: DataFrame, junk: str = "?") -> DataFrame:
    """Raw rows whose surname contains ``junk``, with its first 1-based character position."""
    position = F.locate(junk, F.col("surname"))
    return customers.where(F.col("surname").rlike(SURNAME_OUTSIDE_LETTERS) & (position > 0)).select(
        "customer_id", "surname", position.cast("int").alias("junk_position")
    )


def audit_active_flag(accounts: DataFrame) -> DataFrame:
    """Raw accounts flagged both exited and active member."""
    return accounts.where(active_conflict(accounts))


def unparseable_join_dates(customers: DataFrame) -> DataFrame:
    """Customers whose delivered joining date text is present but not a readable date."""
    return customers.where(
        F.col("bank_doj").isNotNull() & parse_join_date("bank_doj").isNull()
    ).select("customer_id", "bank_doj")


def _unpivot_single_row(row_df: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    return row_df.unpivot([], columns, "column_name", value_name)


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column and rows per table, one aggregation pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
        parts.append(
            row.unpivot(["__rows"], df.columns, "column_name", "null_count").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
                F.col("__rows").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _categorical_flags(counts: DataFrame, max_distinct: int, exact_col: str) -> DataFrame:
    from pyspark.sql import Window

    per_table = Window.partitionBy("table_name")
    is_cat = F.col(exact_col) <= max_distinct
    return counts.withColumn("is_categorical", is_cat).withColumn(
        "all_categorical", F.min(F.col("is_categorical").cast("int")).over(per_table) == 1
    )


def categorical_profile(tables: dict[str, DataFrame], max_distinct: int = 20) -> DataFrame:
    """Exact distinct non-NULL values per column; low-cardinality columns and tables.

    All columns of a table are counted in one aggregation (Spark expands the
    rows once per distinct column and aggregates partially before shuffling).
    """
    parts = []
    for name, df in tables.items():
        row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns])
        parts.append(
            row.unpivot([], df.columns, "column_name", "distinct_count").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("distinct_count").cast("bigint").alias("distinct_count"),
            )
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return _categorical_flags(counts, max_distinct, "distinct_count").select(
        "table_name", "column_name", "distinct_count", "is_categorical", "all_categorical"
    )


def categorical_profile_approx(
    tables: dict[str, DataFrame],
    max_distinct: int = 20,
    exact_below: int = 200,
) -> DataFrame:
    """Distinct counts from HLL sketches, made exact where they are small.

    Each column gets a fixed-size sketch, so the pass shuffles only sketches,
    never values. Columns whose estimate is at most
    ``exact_below`` are recounted exactly in a second pass; their distinct
    values are few, so that pass is cheap, and small counts and the
    categorical test become exact.
    """
    parts = []
    for name, df in tables.items():
        row = df.agg(*[approx_distinct(sketchable(df, c)).alias(c) for c in df.columns])
        estimates = {r["column_name"]: r["distinct_count"] for r in row.unpivot(
            [], df.columns, "column_name", "distinct_count").collect()}
        small = [c for c, v in estimates.items() if v <= exact_below]
        exact = {}
        if small:
            exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first().asDict()
        rows = [(name, c, int(exact.get(c, estimates[c]))) for c in df.columns]
        parts.extend(rows)
    spark = next(iter(tables.values())).sparkSession
    counts = spark.createDataFrame(
        parts, "table_name string, column_name string, distinct_count bigint"
    )
    return _categorical_flags(counts, max_distinct, "distinct_count").select(
        "table_name", "column_name", "distinct_count", "is_categorical", "all_categorical"
    )


def duplicate_customer_report(customers: DataFrame) -> DataFrame:
    """Customers delivered more than once, and whether all their copies are equal.

    Copies are equal when the smallest and largest whole row of the key are
    equal under NULL-safe comparison; ``min`` and ``max`` aggregate partially,
    so a customer with many copies never lands in one task whole.
    """
    row = F.struct(*[F.col(c) for c in customers.columns if c != "customer_id"])
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("customer_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def orphan_account_report(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids present in exactly one of the customer and account tables."""
    c = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    a = accounts.select("customer_id").distinct().withColumn("_a", F.lit(True))
    both = c.join(a, "customer_id", "full_outer")
    return both.where(F.col("_c").isNull() | F.col("_a").isNull()).select(
        "customer_id",
        F.when(F.col("_a").isNull(), F.lit("customer_only")).otherwise(F.lit("account_only")).alias("side"),
    )


ACCOUNT_FLAGS = ["has_credit_card", "is_active_member", "exited"]


def _bad_flag(c: str):
    return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)


def invalid_account_values(accounts: DataFrame) -> DataFrame:
    """One row per account and broken value rule; accounts breaking none are absent.

    Rules: ``score_out_of_range`` (score outside 300..850), ``bad_flag`` (a
    flag other than 0/1), ``exited_and_active`` and ``label_mismatch`` (a
    label differs, NULL-safe, from the one its flag gives).
    """
    score = F.col("credit_score")
    mismatch = None
    for label in LABEL_RULES:
        differs = ~F.col(label).eqNullSafe(flag_label(label))
        mismatch = differs if mismatch is None else (mismatch | differs)
    bad_flag = _bad_flag(ACCOUNT_FLAGS[0]) | _bad_flag(ACCOUNT_FLAGS[1]) | _bad_flag(ACCOUNT_FLAGS[2])
    rules = F.array(
        F.when(score.isNotNull() & ~score.between(300, 850), F.lit("score_out_of_range")),
        F.when(bad_flag, F.lit("bad_flag")),
        F.when(active_conflict(accounts), F.lit("exited_and_active")),
        F.when(mismatch, F.lit("label_mismatch")),
    )
    return accounts.select("customer_id", F.explode(F.array_compact(rules)).alias("rule"))
