"""Predicting which tables will fail in the next migration run.

Features per table come from the catalog (size, layout, flow), its schema
history (number of versions, whether the latest change would be rejected)
and its past attempts (count, failure share, time spent). A logistic
regression from Spark ML learns from history: each table's features as they
stood before its latest attempt, labelled by whether that attempt failed.
The fitted model then scores every table from its full history.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = [
    "log_est_rows", "n_partition_cols", "n_bucket_cols", "is_transactional", "is_jdbc",
    "n_versions", "schema_rejected", "attempts", "failure_share", "mean_seconds",
]


def _history_features(log: DataFrame) -> DataFrame:
    secs = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    failed = (F.lower("status") == "failed").cast("double")
    return log.groupBy("table_id").agg(
        F.count(F.lit(1)).cast("double").alias("attempts"),
        F.avg(failed).alias("failure_share"),
        F.coalesce(F.avg(secs), F.lit(0.0)).alias("mean_seconds"),
    )


def table_features(catalog: DataFrame, verdicts: DataFrame, versions: DataFrame, history: DataFrame) -> DataFrame:
    """One row per catalog table with the numeric features (missing history counts as zero)."""
    base = catalog.select(
        "table_id",
        F.log1p(F.coalesce(F.col("est_rows"), F.lit(0)).cast("double")).alias("log_est_rows"),
        F.size("partition_cols").cast("double").alias("n_partition_cols"),
        F.size("bucket_cols").cast("double").alias("n_bucket_cols"),
        F.col("is_transactional").cast("double").alias("is_transactional"),
        (F.col("source_system") == "sqlserver").cast("double").alias("is_jdbc"),
    )
    n_versions = versions.groupBy("table_id").agg(F.countDistinct("version").cast("double").alias("n_versions"))
    rejected = verdicts.select("table_id", (~F.col("accepted")).cast("double").alias("schema_rejected"))
    out = base.join(n_versions, "table_id", "left").join(rejected, "table_id", "left").join(history, "table_id", "left")
    return out.fillna(0.0, subset=FEATURES)


def predict_failures(catalog: DataFrame, verdicts: DataFrame, versions: DataFrame, log: DataFrame) -> DataFrame:
    """Per table: probability that its next attempt fails, and the 0.5-threshold call; both NULL before any attempt."""
    latest = F.row_number().over(Window.partitionBy("table_id").orderBy(F.col("started_at").desc(), F.col("log_id").desc()))
    ranked = log.withColumn("_rank", latest)
    labels = ranked.where(F.col("_rank") == 1).select(
        "table_id", (F.lower("status") == "failed").cast("double").alias("label")
    )
    earlier = _history_features(ranked.where(F.col("_rank") > 1).drop("_rank"))
    train = table_features(catalog, verdicts, versions, earlier).join(labels, "table_id")
    if train.isEmpty():
        return catalog.select("table_id", F.lit(None).cast("double").alias("p_fail"), F.lit(None).cast("boolean").alias("predicted_fail"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True).fit(assembler.transform(train))
    scored = table_features(catalog, verdicts, versions, _history_features(log))
    # A column expression: the fitted model holds the session and cannot always be sent to tasks.
    weights = [float(w) for w in model.coefficients]
    margin = sum((F.col(name) * w for name, w in zip(FEATURES, weights, strict=True)), F.lit(float(model.intercept)))
    p_fail = 1 / (1 + F.exp(-margin))
    return scored.select("table_id", p_fail.alias("p_fail"), (p_fail >= 0.5).alias("predicted_fail"))
