"""Model-backed reports over a folder of the bank's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import modeling
from churnlens.plans.tables import BankTables
from churnlens.sources.storage import work_path

log = logging.getLogger(__name__)


def customer_kmeans_segments(spark: SparkSession, source: str) -> DataFrame:
    """Five stable customer segments on standardized attributes."""
    return modeling.kmeans_segments(BankTables(spark, source).joined, k=5)


def run_churn_classifier(spark: SparkSession, source: str, model_path: str | None = None):
    """Train, save and score the churn model; returns (scores, held-out AUC, model path)."""
    path = model_path or work_path(spark, "churn_model")
    _, scores, auc = modeling.train_churn_classifier(BankTables(spark, source).joined, path)
    log.info("churn model saved to %s; held-out ROC AUC %s", path, auc)
    return scores, auc, path


def churn_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Each joined customer's probability of leaving, from a saved, validated model."""
    return run_churn_classifier(spark, source)[0]


def churn_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Customer attributes ranked by how much churn differs across their segments."""
    return modeling.churn_drivers(BankTables(spark, source).joined)


def tenure_value_model(spark: SparkSession, source: str) -> DataFrame:
    """Observed, predicted and survival-based expected tenure, and tenure value, per segment."""
    return modeling.tenure_value_model(BankTables(spark, source).joined)
