"""Read propensity: the chance that a message is read, from when and how it was sent.

A logistic regression on hashed send weekday, hour, channel, template and
campaign key, fitted with Spark ML (distributed gradient steps over the
cluster), evaluated on a held-out share of the log, and applied to every
message to give a predicted read rate per channel and send slot. Hashing keeps
the list of campaign keys, which grows with the log, off the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import normalize_key

CATEGORICAL = ("Channel", "Template_Name", "utm_key")

# Category standing for a missing or blank value.
MISSING = "(none)"
NUMBERED = ("Day_Number", "Hour")


def propensity_features(messages: DataFrame) -> DataFrame:
    """Send weekday, hour, channel, template, campaign key and the read label of each message."""
    return messages.select(
        F.dayofweek("SENT").alias("Day_Number"), F.hour("SENT").alias("Hour"),
        F.coalesce(F.col("Channel"), F.lit(MISSING)).alias("Channel"),
        F.coalesce(F.col("Template_Name"), F.lit(MISSING)).alias("Template_Name"),
        F.coalesce(F.nullif(normalize_key(F.col("UTM_Campaign_Name")), F.lit("")), F.lit(MISSING)).alias("utm_key"),
        F.col("READ").isNotNull().cast("double").alias("label"),
    )


def propensity_pipeline(reg: float = 0.01, iterations: int = 50) -> Pipeline:
    """Hash the send attributes, each value a category, then fit a logistic regression."""
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMBERED], outputCol="features", categoricalCols=list(NUMBERED),
                           numFeatures=1 << 18)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations)
    return Pipeline(stages=[hasher, lr])


def read_propensity(messages: DataFrame, holdout: float = 0.2, seed: int = 17) -> DataFrame:
    """Predicted and observed read rate per (Channel, Day_Number, Hour), with held-out quality.

    The log is split at random into training and held-out rows; the model is
    fitted on the former, and ``holdout_auc`` and ``holdout_accuracy`` (at a
    0.5 threshold) are measured on the latter, next to ``baseline_accuracy``
    of always predicting the majority class. Every message is then scored.
    """
    data = propensity_features(messages)
    train, test = data.randomSplit([1.0 - holdout, holdout], seed=seed)
    model = propensity_pipeline().fit(train)
    scored_test = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored_test)
    quality = scored_test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("holdout_accuracy"),
        F.avg("label").alias("__rate"),
    ).first()
    baseline = max(quality["__rate"] or 0.0, 1.0 - (quality["__rate"] or 0.0))
    scored = model.transform(data).withColumn("__p", vector_to_array("probability")[1])
    slots = scored.groupBy("Channel", "Day_Number", "Hour").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("label").alias("read_rate"),
        F.avg("__p").alias("predicted_read_rate"))
    return slots.select(
        F.when(F.col("Channel") != MISSING, F.col("Channel")).alias("Channel"),
        F.col("Day_Number").cast("int").alias("Day_Number"), F.col("Hour").cast("int").alias("Hour"),
        "messages", "read_rate", "predicted_read_rate",
        F.lit(float(auc)).alias("holdout_auc"),
        F.lit(float(quality["holdout_accuracy"] or 0.0)).alias("holdout_accuracy"),
        F.lit(float(baseline)).alias("baseline_accuracy"),
    )
