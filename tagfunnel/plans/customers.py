"""Reports on customers, the buyers named on invoice lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import money_sum, sale_key
from tagfunnel.functions.text import strip_space
from tagfunnel.operators.ranking import rows_below
from tagfunnel.sources.store import work_dir


def customer_value_scores(invoices: DataFrame) -> DataFrame:
    """Last purchase, distinct sales and revenue per customer, each scored from 1 to 5 among all customers.

    Takes cleaned invoice lines; those without a customer number or an invoice
    date are left out. A score is 1 plus the whole part of 5 * (customers with
    a strictly worse value) / (all customers), so equal values score alike.
    The totals are written to the shared work folder once and ranked from there.
    """
    spark = invoices.sparkSession
    customer = F.nullif(strip_space(F.col("Invoice_costomer_number")), F.lit(""))
    folder = work_dir(spark, "customers", uuid.uuid4().hex)
    invoices.withColumn("customer", customer).where("customer IS NOT NULL AND Invoice_Date IS NOT NULL") \
        .groupBy("customer").agg(
            F.max("Invoice_Date").alias("last_purchase"),
            F.countDistinct(sale_key(F.col("Invoice_number"), F.col("Invoice_model_number"))).alias("sales"),
            F.coalesce(money_sum(F.col("Invoice_billing_amount")), F.lit(0.0)).alias("revenue")) \
        .withColumn("rounded", F.round("revenue", 2)).write.parquet(folder)
    totals = spark.read.parquet(folder)
    customers = totals.count()
    scored = totals
    for value, score in (("last_purchase", "recency_score"), ("sales", "sales_score"), ("rounded", "revenue_score")):
        scored = scored.join(rows_below(totals, value, "worse"), value) \
            .withColumn(score, (1 + F.floor(F.col("worse") * 5 / customers)).cast("int")).drop("worse")
    return scored.select("customer", "last_purchase", "sales", "revenue", "recency_score", "sales_score",
                         "revenue_score")
