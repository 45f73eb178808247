"""Predict an order's cancellation probability from features available when it is placed.

All features are categorical, so orders are pre-aggregated into counts per feature combination.
Training uses the counts as weights and scans the orders once, regardless of the iteration count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketledger.functions.dates import local_hour
from marketledger.functions.text import or_empty
from marketledger.session import checkpoint, get_shared_dir
from marketledger.sources.filesystem import Folder
from marketledger.sources.marketplaces import Marketplaces

FEATURES = [
    "sold_in",
    "shop",
    "payment",
    "fulfillment",
    "payment_and_fulfillment",
    "time_of_day",
]

_HOURS_PER_BAND = 3


def train(orders_df: DataFrame, marketplaces: Marketplaces) -> PipelineModel:
    """Fit a logistic regression on current orders, using ``is_canceled`` as the label."""
    label = F.col("is_canceled").cast("double").alias("label")
    counts_df = (
        _with_features(orders_df, marketplaces).groupBy(*FEATURES, label).count()
    )
    # A pseudocount of 0.5 per class keeps the model defined if the history contains only one class.
    prior_df = orders_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "0.5D AS count"
    )
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 12),
        LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
    ]
    train_df = checkpoint(counts_df.unionByName(prior_df, allowMissingColumns=True))
    hasher, lr_model = Pipeline(stages=stages).fit(train_df).stages
    return PipelineModel(
        [hasher, _strip_training_summary(lr_model, orders_df.sparkSession)]
    )


def score(
    model: PipelineModel, orders_df: DataFrame, marketplaces: Marketplaces
) -> DataFrame:
    """Add ``cancel_probability``. Feature values not seen during training have no effect."""
    probability = vector_to_array(F.col("probability"))[1]
    scored_df = model.transform(_with_features(orders_df, marketplaces))
    return scored_df.select(*orders_df.columns, probability.alias("cancel_probability"))


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and actual cancellation rates."""
    label = F.col("is_canceled").cast("double").alias("label")
    counts_df = checkpoint(scored_df.groupBy("cancel_probability", label).count())
    auc = None
    if counts_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="cancel_probability", weightCol="count", numBins=0
        ).evaluate(counts_df)
    return counts_df.selectExpr(
        "coalesce(sum(count), 0) AS orders",
        "sum(count * label) / sum(count) AS canceled_share",
        "sum(count * cancel_probability) / sum(count) AS mean_probability",
    ).withColumn("area_under_roc", F.lit(auc).cast("double"))


def _strip_training_summary(
    lr_model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be serialized to tasks.

    A newly trained model's summary references the session, and a session that has ever observed
    metrics, as the sales job does, cannot be serialized.
    """
    temp_dir = Folder(spark, get_shared_dir(spark)).new_temporary("model")
    try:
        lr_model.save(path := temp_dir.child("regression").path)
        return LogisticRegressionModel.load(path)
    finally:
        temp_dir.remove_if_own()


def _with_features(orders_df: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    payment = or_empty("payment_method")
    fulfillment = or_empty("fulfillment_channel")
    hour_bucket = F.floor(
        local_hour("created_at", marketplaces.time_zone()) / _HOURS_PER_BAND
    )
    return orders_df.withColumns(
        {
            "sold_in": marketplaces.country(),
            "shop": F.col("is_non_amazon").cast("string"),
            "payment": payment,
            "fulfillment": fulfillment,
            "payment_and_fulfillment": F.concat_ws("/", payment, fulfillment),
            "time_of_day": hour_bucket.cast("string"),
        }
    )
