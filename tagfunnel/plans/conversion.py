"""Chance that a new lead buys within 90 days, from what its first export says.

A logistic regression on hashed lead attributes, fitted with Spark ML. Hashing
needs no list of the values in use, so campaigns and cities may grow without
bound, and a lead with values never seen before gets a score as well.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import brand_key, normalize_key, parse_mixed_date
from tagfunnel.operators.ranking import first_per_key
from tagfunnel.plans.leads import first_sales

WINDOW_DAYS = 90
TEXTS = ("City", "Model_Interest", "Lead_Status", "Lead_Sub_Status", "Lead_Source", "Marketing_Source",
         "Marketing_Medium", "Lead_OS")
FEATURES = [*TEXTS, "campaign", "brand", "score"]


def lead_outcomes(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """(Lead_Id, start_date, converted) per lead with a creation day; takes the raw feeds.

    ``converted`` holds when the lead's first sale is at most 90 days after its earliest creation day.
    """
    starts = leads.groupBy("Lead_Id").agg(F.min(parse_mixed_date(F.col("Lead_Created_At"))).alias("start_date")) \
        .where("start_date IS NOT NULL")
    sold_in_time = F.coalesce(F.datediff("sold", "start_date") <= WINDOW_DAYS, F.lit(False))
    return starts.join(first_sales(invoices), F.col("Lead_Id").cast("string") == F.col("number"), "left") \
        .select("Lead_Id", "start_date", sold_in_time.alias("converted"))


def first_export_features(leads: DataFrame) -> DataFrame:
    """Attributes of each lead's first export; later exports have no influence."""
    attributes = leads.select(
        "Lead_Id", "Updated_At", *[normalize_key(F.col(c)).alias(c) for c in TEXTS],
        normalize_key(F.col("Final_UTM_Campaign")).alias("campaign"), brand_key(F.col("Lead_Brand")).alias("brand"),
        (F.when(~F.isnan("Score"), F.col("Score")) / 100).alias("score"))
    return first_per_key(attributes, ["Lead_Id"], [F.col("Updated_At"), *[F.col(c) for c in FEATURES]])


def learn_conversion(leads: DataFrame, invoices: DataFrame, cut_off: _dt.date) -> PipelineModel:
    """Fit the model on leads whose 90 days had passed at ``cut_off``.

    One converted and one unconverted lead without attributes are added, so
    that the chance stays strictly between 0 and 1 however few leads there are.
    """
    known = lead_outcomes(leads, invoices).where(F.date_add("start_date", WINDOW_DAYS) <= F.lit(cut_off))
    train = first_export_features(leads).join(known, "Lead_Id") \
        .select(*FEATURES, F.col("converted").cast("double").alias("label"))
    prior = leads.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double")
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 16)
    regression = LogisticRegression(regParam=0.01, standardization=False, maxIter=50)
    return Pipeline(stages=[hasher, regression]).fit(train.unionByName(prior, allowMissingColumns=True))


def lead_conversion_score(model: PipelineModel, leads: DataFrame, invoices: DataFrame, cut_off: _dt.date) -> DataFrame:
    """Start, outcome so far and learned chance of every lead that started on or after ``cut_off``."""
    new = lead_outcomes(leads, invoices).where(F.col("start_date") >= F.lit(cut_off))
    return model.transform(first_export_features(leads).join(new, "Lead_Id")).select(
        "Lead_Id", "start_date", "converted", vector_to_array("probability")[1].alias("probability"))
