"""Column expressions shared by every operator.

These are plain compositions of ``pyspark.sql.functions``, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from churnlens.functions.dates import parse_join_date, utc_date, utc_month, utc_year
from churnlens.functions.segments import (
    age_bracket,
    age_bucket_overlap,
    age_bucket_strict,
    churn_risk_tier,
    credit_band,
    flag_label,
    LABEL_RULES,
)
from churnlens.functions.stats import exact_mean, exact_mean_decimal, pearson, rate, rounded_mean
from churnlens.functions.text import customer_key, ends_with, key_owner, strip_junk

__all__ = [
    "parse_join_date",
    "utc_date",
    "utc_month",
    "utc_year",
    "age_bracket",
    "age_bucket_overlap",
    "age_bucket_strict",
    "churn_risk_tier",
    "credit_band",
    "flag_label",
    "LABEL_RULES",
    "exact_mean",
    "exact_mean_decimal",
    "pearson",
    "rate",
    "rounded_mean",
    "customer_key",
    "ends_with",
    "key_owner",
    "strip_junk",
]
