"""Models over session features: behaviour clusters and a learned bot score.

Both use Spark ML, so training and scoring are distributed over the
sessions; the feature frame is checkpointed first because training makes
several passes over it.  Features are the eight behavioural features, log-scaled where
they are counts or rates, with a missing ratio or gap encoded as 0 plus an
indicator, then standardized.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.sources.storage import materialize

LOG_SCALED = ("request_count", "requests_per_minute", "session_duration_sec", "unique_paths",
              "unique_path_templates", "mean_inter_request_gap", "html_to_asset_ratio")
RATIOS = ("missing_referer_ratio", "status_4xx_ratio")
FEATURE_COLUMNS = tuple(f"_f_{c}" for c in LOG_SCALED + RATIOS) + (
    "_f_no_assets",
    "_f_no_gap",
)


def feature_frame(scored: DataFrame) -> DataFrame:
    def log1p(c: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return scored.select(
        "*",
        *[log1p(c).alias(f"_f_{c}") for c in LOG_SCALED],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_f_{c}") for c in RATIOS],
        F.col("html_to_asset_ratio").isNull().cast("double").alias("_f_no_assets"),
        F.col("mean_inter_request_gap").isNull().cast("double").alias("_f_no_gap"),
    )


def _vectorize() -> list:
    return [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
    ]


def behaviour_clusters(scored: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign every session to one of k behaviour clusters (k-means).

    Returns the session keys, its band and context, the cluster and the
    cluster's size, for review and for drafting new rules.
    """
    data = materialize(feature_frame(scored))
    model = Pipeline(
        stages=_vectorize() + [KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster")]
    ).fit(data)
    out = model.transform(data).select(
        "session_id", "session_date", "src_ip", "user_agent", "risk_band", "context_tag",
        "rule_score", F.col("cluster").cast("int").alias("cluster"),
    )
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    # One row per cluster, of which there are k.
    return out.join(F.broadcast(sizes), "cluster").select(
        "session_id", "session_date", "src_ip", "user_agent", "risk_band", "context_tag",
        "rule_score", "cluster", "cluster_size",
    )


def holdout_flag(session_id: Column, folds: int = 5) -> Column:
    """Deterministic held-out split: one fold in `folds` by a hash of the id."""
    return F.pmod(F.xxhash64(session_id), F.lit(folds)) == 0


def model_scores(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score sessions with a classifier trained on behaviour alone.

    The label is the known-bot context (hostname or agent signature); the
    model sees only behavioural features, so it can flag sessions that act
    like known crawlers without announcing themselves.  Training uses the
    sessions outside the held-out fold; every session gets a probability.
    Columns: session keys, band, label, bot_probability, model_flag,
    in_holdout and the held-out area under the ROC curve.
    """
    data = materialize(feature_frame(scored)).select(
        "*",
        (F.col("context_tag") == "known_bot_candidate").cast("double").alias("label"),
        holdout_flag(F.col("session_id")).alias("in_holdout"),
    )
    pipeline = Pipeline(
        stages=_vectorize()
        + [LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)]
    )
    model = pipeline.fit(data.where(~F.col("in_holdout")))
    scored_out = data.withColumn("_p", linear_probability(model))
    auc = holdout_auc(scored_out.where(F.col("in_holdout")), "label", "_p").scalar()
    return scored_out.select(
        "session_id",
        "session_date",
        "src_ip",
        "user_agent",
        "risk_band",
        "rule_score",
        F.col("label").cast("boolean").alias("is_known_bot"),
        F.col("_p").alias("bot_probability"),
        (F.col("_p") >= threshold).alias("model_flag"),
        "in_holdout",
        auc.alias("holdout_auc"),
    )


def linear_probability(model) -> Column:
    """The fitted pipeline's bot probability as a plain column expression.

    Standardization and the logistic model are a handful of numbers, so
    scoring is sigmoid(intercept + sum(coef * (x - mean) / std)) evaluated
    inside Spark's generated code, with no vector UDFs on the hot path.
    """
    scaler, lr = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    coef = lr.coefficients.toArray()
    z = F.lit(float(lr.intercept))
    for name, m, sd, c in zip(FEATURE_COLUMNS, mean, std, coef):
        if sd > 0:
            z = z + F.lit(float(c / sd)) * (F.col(name) - F.lit(float(m)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def holdout_auc(df: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from a score histogram, as a one-row frame.

    Scores in [0, 1] are binned; AUC is the chance that a positive outranks a
    negative, counting same-bin pairs as half.  Only the bin counts (at most
    `bins` rows) are ordered, so no global sort of the sessions is needed.
    NULL when the held-out rows lack either class.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("_bin")
    hist = df.groupBy(b).agg(
        F.sum(F.col(label)).alias("_pos"),
        F.sum(1 - F.col(label)).alias("_neg"),
    )
    below = Window.partitionBy(F.lit(1)).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0.0)))
    return hist.agg(
        (
            F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg")))
            / F.nullif(F.sum("_pos") * F.sum("_neg"), F.lit(0.0))
        ).alias("auc")
    )
