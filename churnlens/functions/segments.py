"""Segment bands, risk rules and text labels.

Bounds are inclusive and the first matching band wins. The three age schemes
differ on purpose: each report keeps the brackets it was defined with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions._col import as_col

# Credit score bands: (lowest score, highest score, name), checked in this order.
CREDIT_BANDS = [
    (800, 850, "Excellent"),
    (740, 799, "Very Good"),
    (670, 739, "Good"),
    (580, 669, "Fair"),
    (300, 579, "Poor"),
]
UNKNOWN = "Unknown"


def _first_match(value: Column, bands, default: str | None) -> Column:
    expr = None
    for low, high, name in bands:
        if high is None:
            cond = value >= low
        else:
            cond = value.between(low, high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit(default))


def credit_band(score: str | Column) -> Column:
    """Credit band name; scores outside 300..850 and NULL are ``Unknown``."""
    return _first_match(as_col(score), CREDIT_BANDS, UNKNOWN)


def age_bracket(age: str | Column) -> Column:
    """18-30, 31-50, and ``50+`` for everything else, under-18s and NULL included."""
    return _first_match(as_col(age), [(18, 30, "18-30"), (31, 50, "31-50")], "50+")


def age_bucket_overlap(age: str | Column) -> Column:
    """18..30 ``18-30``, 30..50 ``30-50``, 50 and over ``50+``, else ``Unknown``.

    The ranges overlap at 30 and 50; the first match wins, so 30 is ``18-30``
    and 50 is ``30-50``.
    """
    return _first_match(
        as_col(age), [(18, 30, "18-30"), (30, 50, "30-50"), (50, None, "50+")], UNKNOWN
    )


def age_bucket_strict(age: str | Column) -> Column:
    """18..30 ``18-30``, 31..50 ``31-50``, 51 and over ``50+``, else ``Unknown``."""
    return _first_match(
        as_col(age), [(18, 30, "18-30"), (31, 50, "31-50"), (51, None, "50+")], UNKNOWN
    )


def churn_risk_tier(tenure: str | Column, products: str | Column, tenure_cut: int = 4) -> Column:
    """``High`` for short tenure with one product, ``Low`` for long tenure with
    several, ``Medium`` otherwise (NULL inputs included)."""
    t, p = as_col(tenure), as_col(products)
    return (
        F.when((t < tenure_cut) & (p == 1), "High")
        .when((t >= tenure_cut) & (p > 1), "Low")
        .otherwise("Medium")
    )


# The text label of each 0/1 flag: label column -> (flag column, label for 1, label for 0).
LABEL_RULES = {
    "credit_card": ("has_credit_card", "Card Holder", "No Card"),
    "active_customer": ("is_active_member", "Active Member", "Inactive Member"),
    "exit_customer": ("exited", "Exit", "Retain"),
}


def flag_label(label: str, flag: str | Column | None = None) -> Column:
    """The label that ``LABEL_RULES`` gives a flag; NULL for any other value."""
    flag_col, one, zero = LABEL_RULES[label]
    f = as_col(flag if flag is not None else flag_col)
    return F.when(f == 1, one).when(f == 0, zero)
