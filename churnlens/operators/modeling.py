"""Customer models on Spark ML: segments, churn probability, drivers and tenure value.

Training runs on Spark's distributed learners. Feature preparation stays in
built-in expressions; the only driver-side state is a model's parameters
(k centroids, tree ensembles), whose size does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import age_bracket, credit_band, rate
from churnlens.sources.storage import work_path, write_snapshot

SEGMENT_FEATURES = ["age", "estimated_salary", "credit_score", "tenure", "balance", "num_of_products"]


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """Features scaled to mean 0 and population standard deviation 1; constants become 0.

    The means and deviations come from one aggregation and are applied as
    literal expressions.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
    ).first()
    cols = []
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0 or math.isnan(sd):
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return df.select("*", *cols)


def _sq_distance(zcols: list[str], centre: list[float]) -> Column:
    total = None
    for c, v in zip(zcols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def _assign(df: DataFrame, zcols: list[str], centres: list[list[float]]) -> DataFrame:
    """Each row's nearest centre as ``cluster``, the first of equally near ones, and ``_d2``, its squared distance."""
    distances = F.array(*[_sq_distance(zcols, c) for c in centres])
    nearest = df.withColumn("_distances", distances).withColumn("_d2", F.array_min("_distances"))
    return nearest.withColumn("cluster", F.array_position("_distances", F.col("_d2")) - 1).drop("_distances")


def kmeans_segments(
    joined: DataFrame, k: int = 5, seed: int = 7, max_refinements: int = 1000
) -> DataFrame:
    """Cluster customers on standardized features into ``k`` stable segments.

    The customers' features are written once, and every pass reads them there.
    Spark ML's k-means (k-means|| initialisation) runs until its centres
    settle. Lloyd steps then confirm that the centroids (the means of their
    members) have stopped moving, or go on until they have, so every customer
    is at its nearest centroid and each centroid is the mean of its members. Empty clusters are re-seeded at
    the customers farthest from their centroids. Each step is one distributed
    pass; only the ``k`` centroids travel to the driver. A clustering that is
    still moving after ``max_refinements`` passes is an error.
    """
    features = joined.select("customer_id", *SEGMENT_FEATURES).dropna()
    base = write_snapshot(features, work_path(joined.sparkSession, "segment-features"))
    zcols = [f"z_{c}" for c in SEGMENT_FEATURES]
    points = standardize(base, SEGMENT_FEATURES).select("customer_id", *zcols)
    customers = points.count()
    if customers < k:
        raise ValueError(f"cannot form {k} clusters from {customers} customers")
    assembled = VectorAssembler(inputCols=zcols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_refinements, tol=0.0, featuresCol="features").fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_refinements):
        assigned = _assign(points, zcols, centres)
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()
        means = {r["cluster"]: [r[c] for c in zcols] for r in rows}
        missing = [i for i in range(k) if i not in means]
        if missing:
            # re-seed empty clusters at the customers farthest from their centroids
            far = assigned.orderBy(F.desc("_d2")).select(*zcols).limit(len(missing)).collect()
            if len(far) < len(missing):
                raise ValueError(f"cannot form {k} clusters from {customers} customers")
            for i, p in zip(missing, far):
                means[i] = [float(x) for x in p]
        new = [means[i] for i in range(k)]
        shift = max(abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)) if len(centres) == k else 1.0
        centres = new
        if shift < 1e-12 and not missing:
            break
    else:
        raise RuntimeError(f"the clusters still moved after {max_refinements} passes")
    result = _assign(points, zcols, centres).select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt("_d2").alias("distance")
    )
    return result


def tidy_gender(c: str = "gender") -> Column:
    g = F.lower(F.trim(F.col(c)))
    return F.when(g.startswith("f"), "Female").when(g.startswith("m"), "Male")


def tidy_region(c: str = "geography") -> Column:
    return F.initcap(F.trim(F.col(c)))


CLASSIFIER_NUMERIC = [
    "age",
    "estimated_salary",
    "credit_score",
    "tenure",
    "balance",
    "num_of_products",
    "has_credit_card",
]


def holdout(customer_id: Column) -> Column:
    """Customers held out from training: those whose id is divisible by 5."""
    return F.pmod(customer_id, F.lit(5)) == 0


def churn_features(joined: DataFrame) -> DataFrame:
    """Label and model inputs; ``is_active_member`` and the labels are left out
    because they are derived from or repaired with the exit flag."""
    return joined.select(
        "customer_id",
        F.col("exited").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_NUMERIC],
        tidy_gender().alias("gender_clean"),
        tidy_region().alias("region_clean"),
    )


def churn_model_pipeline(seed: int = 11) -> Pipeline:
    imputed = [f"{c}_i" for c in CLASSIFIER_NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=CLASSIFIER_NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(
                inputCols=["gender_clean", "region_clean"],
                outputCols=["gender_ix", "region_ix"],
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=["gender_ix", "region_ix"], outputCols=["gender_oh", "region_oh"]),
            VectorAssembler(inputCols=imputed + ["gender_oh", "region_oh"], outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, seed=seed),
        ]
    )


def train_churn_classifier(joined: DataFrame, model_path: str | None = None):
    """Fit the churn model on customers not held out; return (model, scores, held-out AUC).

    ``scores`` has ``customer_id`` and ``churn_probability`` for every joined
    customer. The fitted model is saved to ``model_path`` when given. Without
    customers there is no model, no AUC and no score.
    """
    spark = joined.sparkSession
    data = write_snapshot(churn_features(joined), work_path(spark, "churn-features"))
    if data.isEmpty():
        return None, data.select("customer_id", F.lit(None).cast("double").alias("churn_probability")), None
    train = data.where(F.col("label").isNotNull() & ~holdout(F.col("customer_id")))
    model = churn_model_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(data).withColumn(
        "churn_probability", vector_to_array("probability")[1]
    )
    test = scored.where(holdout(F.col("customer_id")) & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="churn_probability", metricName="areaUnderROC"
    ).evaluate(test)
    return model, scored.select("customer_id", "churn_probability"), auc


def score_churn(model_path: str, joined: DataFrame) -> DataFrame:
    """Churn probability of each customer from a saved churn model.

    ``joined`` holds customers joined to their accounts, as for training;
    the saved pipeline imputes, encodes and scores them in one pass.
    """
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    scored = model.transform(churn_features(joined))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_driver_segments(joined: DataFrame) -> DataFrame:
    """The attributes churn is compared across, each as a text segment per customer."""
    balance = F.col("balance")
    balance_band = (
        F.when(balance.isNull(), "unknown")
        .when(balance == 0, "zero")
        .when(balance < 50_000, "under 50k")
        .when(balance < 100_000, "50k-100k")
        .when(balance < 150_000, "100k-150k")
        .otherwise("150k and over")
    )
    salary = F.col("estimated_salary")
    salary_band = (
        F.when(salary.isNull(), "unknown")
        .when(salary < 50_000, "under 50k")
        .when(salary < 100_000, "50k-100k")
        .when(salary < 150_000, "100k-150k")
        .otherwise("150k and over")
    )

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("unknown"))

    return joined.select(
        "exited",
        text(tidy_region()).alias("geography"),
        text(tidy_gender()).alias("gender"),
        age_bracket("age").alias("age_bracket"),
        credit_band("credit_score").alias("credit_band"),
        text(F.col("tenure")).alias("tenure"),
        balance_band.alias("balance_band"),
        salary_band.alias("salary_band"),
        text(F.col("num_of_products")).alias("num_of_products"),
        text(F.col("has_credit_card")).alias("has_credit_card"),
    )


def churn_drivers(joined: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Rank attributes by how strongly churn differs across their segments.

    For each attribute the information value is
    ``sum over segments of (share of leavers - share of stayers) * ln(ratio)``
    (with ``smoothing`` added to each count so empty cells stay finite). The
    table is unpivoted to (attribute, segment) and aggregated once; the
    ranking windows run over the small per-segment result.
    """
    segs = churn_driver_segments(joined)
    attrs = [c for c in segs.columns if c != "exited"]
    long = segs.unpivot("exited", attrs, "attribute", "segment")
    cells = long.groupBy("attribute", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("exited") == 1).alias("churned")
    )
    per_attr = Window.partitionBy("attribute")
    s = F.lit(smoothing)
    churned = F.col("churned") + s
    stayed = F.col("customers") - F.col("churned") + s
    share_churned = churned / F.sum(churned).over(per_attr)
    share_stayed = stayed / F.sum(stayed).over(per_attr)
    cells = cells.withColumn("rate", rate(F.col("churned"), F.col("customers"))).withColumn(
        "iv_part", (share_churned - share_stayed) * F.ln(share_churned / share_stayed)
    )
    summary = cells.groupBy("attribute").agg(
        F.sum("iv_part").alias("information_value"),
        (F.max("rate") - F.min("rate")).alias("churn_rate_spread"),
        F.max_by("segment", F.struct("rate", "customers")).alias("riskiest_segment"),
        F.max("rate").alias("riskiest_segment_rate"),
        F.count(F.lit(1)).alias("segments"),
    )
    return summary.withColumn(
        "driver_rank", F.rank().over(Window.orderBy(F.desc("information_value"))).cast("int")
    ).orderBy("driver_rank", "attribute")


TENURE_SEGMENT = ["region", "age_bracket", "segment_products"]
TENURE_VALUE = (
    "region string, age_bracket string, num_of_products int, customers bigint, avg_tenure double, predicted_tenure double, "
    "expected_lifetime_years double, avg_balance double, churn_rate double, tenure_value double"
)


def segment_survival_lifetime(segmented: DataFrame, segment: list[str]) -> DataFrame:
    """Expected lifetime in years per segment from a Kaplan-Meier curve over tenure.

    Within a segment, accounts that exited are events at their tenure and the
    others are censored there. The expected lifetime is the restricted mean
    up to the segment's longest tenure: the sum, over every year from 0 to
    that tenure, of the share still with the bank at the year's start. The
    curve only steps at tenures present, so each present tenure covers the
    years since the previous one. Counts are aggregated per
    (segment, tenure) first; the windows then run over at most one row per
    tenure value inside a segment.
    """
    counts = (
        segmented.where(F.col("tenure").isNotNull())
        .groupBy(*segment, "tenure")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("exited") == 1).alias("_exits"))
    )
    by_tenure = Window.partitionBy(*segment).orderBy("tenure")
    from_top = Window.partitionBy(*segment).orderBy(F.desc("tenure")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = counts.withColumn("_at_risk", F.sum("_rows").over(from_top)).withColumn(
        "_factor", F.lit(1.0) - F.col("_exits") / F.col("_at_risk")
    )
    curve = curve.withColumn(
        "_survival", F.aggregate(F.collect_list("_factor").over(upto), F.lit(1.0), lambda acc, x: acc * x)
    ).withColumn("_before", F.coalesce(F.lag("_survival").over(by_tenure), F.lit(1.0))).withColumn(
        "_years", F.col("tenure") - F.coalesce(F.lag("tenure").over(by_tenure), F.lit(-1))
    )
    return curve.groupBy(*segment).agg(
        F.sum(F.col("_before") * F.col("_years")).alias("expected_lifetime_years")
    )


def tenure_value_model(joined: DataFrame, seed: int = 13) -> DataFrame:
    """Observed, predicted and expected tenure, and tenure value, per customer segment.

    Segments are region, age bracket and product count. Two models:

    * boosted regression trees learn tenure from the customer's attributes (the
      exit flag excluded) and gives each segment's mean predicted tenure;
    * a Kaplan-Meier curve per segment, with exits as events at their
      tenure, gives the expected lifetime in years.

    ``tenure_value`` is the expected lifetime times the segment's mean
    balance: the balance-years a segment's customer is expected to hold.
    """
    numeric = ["age", "estimated_salary", "credit_score", "balance", "num_of_products", "has_credit_card"]
    data = joined.where(F.col("tenure").isNotNull()).select(
        "customer_id",
        "tenure",
        F.col("tenure").cast("double").alias("label"),
        "exited",
        F.col("num_of_products").alias("segment_products"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        tidy_region().alias("region"),
        age_bracket("age").alias("age_bracket"),
    )
    data = write_snapshot(data, work_path(data.sparkSession, "tenure-features"))
    if data.isEmpty():
        return data.sparkSession.createDataFrame([], TENURE_VALUE)
    imputed = [f"{c}_i" for c in numeric]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
            StringIndexer(inputCol="region", outputCol="region_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["region_ix"], outputCols=["region_oh"]),
            VectorAssembler(inputCols=imputed + ["region_oh"], outputCol="features"),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=seed),
        ]
    )
    predicted = pipeline.fit(data).transform(data)
    observed = predicted.groupBy(*TENURE_SEGMENT).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("label").alias("avg_tenure"),
        F.avg("prediction").alias("predicted_tenure"),
        F.avg(F.col("balance")).alias("avg_balance"),
        rate(F.count_if(F.col("exited") == 1), F.count(F.lit(1))).alias("churn_rate"),
    )
    lifetime = segment_survival_lifetime(data, TENURE_SEGMENT)
    return (
        observed.join(lifetime, [observed[c].eqNullSafe(lifetime[c]) for c in TENURE_SEGMENT])
        .select(
            *[observed[c] for c in TENURE_SEGMENT],
            "customers",
            "avg_tenure",
            "predicted_tenure",
            "expected_lifetime_years",
            "avg_balance",
            "churn_rate",
            (F.col("expected_lifetime_years") * F.col("avg_balance")).alias("tenure_value"),
        )
        .withColumnRenamed("segment_products", "num_of_products")
    )
