"""What messages bring in: spend and reads per template, and purchases after a read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagfunnel.functions import normalize_key, parse_mixed_date, parse_plain_number, ratio, sale_key
from tagfunnel.functions.text import strip_space
from tagfunnel.plans.messages import message_dedup


def template_names(catalog: DataFrame) -> DataFrame:
    """(Template_Id, Template_Name): each id's name in its latest export; of tied rows, the smallest name."""
    exports = catalog.groupBy("Template_Id", "Updated_At").agg(F.min("Template_Name").alias("Template_Name"))
    latest = F.max(F.struct("Updated_At", "Template_Name"))["Template_Name"]
    return exports.groupBy("Template_Id").agg(latest.alias("Template_Name"))


def template_performance(sends: DataFrame, catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Per template name: send rows, volume and cost of the sheet, and distinct messages and reads of the log.

    The sheet knows templates by id, the log by name. Sends whose id is NULL,
    unlisted or nameless share the NULL row with messages without a name.

    Sends are totalled per id before they meet the catalog, so a template that
    very many sends use costs one row in the join.
    """
    none = F.lit(0).cast("long")
    per_id = sends.groupBy("Template_Id").agg(
        F.count(F.lit(1)).alias("sheet_rows"), F.sum("Sent").alias("sheet_sent"),
        F.sum(parse_plain_number(F.col("Spend"))).alias("cost"))
    sheet = per_id.join(template_names(catalog), "Template_Id", "left") \
        .select("Template_Name", "sheet_rows", "sheet_sent", "cost", none.alias("messages"), none.alias("reads"))
    log = message_dedup(messages).groupBy("Template_Name").agg(
        F.count(F.lit(1)).alias("messages"), F.count("READ").alias("reads"))
    both = sheet.unionByName(log, allowMissingColumns=True).groupBy("Template_Name").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in
        (("sheet_rows", "long"), ("sheet_sent", "long"), ("cost", "double"), ("messages", "long"), ("reads", "long"))])
    return both.withColumn("read_share", ratio(F.col("reads"), F.col("messages")))


def last_reads(messages: DataFrame, wanted: DataFrame) -> DataFrame:
    """(Recipient, day, last_read): the message that each recipient of ``wanted`` read last up to the end of ``day``.

    ``last_read`` holds the read time, the negated message id (so that the
    smallest id wins a tie) and the campaign key; days without an earlier read
    are left out. Reads are reduced to one per recipient and day first, so that
    a recipient's history is no longer than the calendar.
    """
    reads = message_dedup(messages).where("READ IS NOT NULL AND Recipient IS NOT NULL").select(
        "Recipient", F.to_date("READ").alias("day"),
        F.struct("READ", (-F.col("message_id")).alias("order"),
                 normalize_key(F.col("UTM_Campaign_Name")).alias("utm_key")).alias("read"))
    daily = reads.groupBy("Recipient", "day").agg(F.max("read").alias("read")).withColumn("asked", F.lit(False))
    events = daily.unionByName(wanted.select("Recipient", "day").distinct().withColumn("asked", F.lit(True)),
                               allowMissingColumns=True)
    so_far = Window.partitionBy("Recipient").orderBy("day")
    return events.select("Recipient", "day", "asked", F.max("read").over(so_far).alias("last_read")) \
        .where("asked AND last_read IS NOT NULL").drop("asked")


def read_to_sale_attribution(messages: DataFrame, recipients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice lines, sales and revenue per campaign key of the message that the buyer read last before buying.

    Takes the raw feeds. ``recipients`` links leads to masked recipients; a
    lead may have several, and a recipient several leads. Lines whose buyer read
    nothing up to the invoice day are in one row with ``read_before`` false.

    Lines meet reads by buyer and day, never one by one, and sales are counted
    by grouping on the sale first, so neither a shared number nor a dominant
    campaign ends up in one task.
    """
    lines = invoices.select(
        strip_space(F.col("Lead_Number")).alias("number"), parse_mixed_date(F.col("Date_of_invoice")).alias("day"),
        parse_plain_number(F.col("Invoice_billing_amount")).alias("amount"),
        sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")).alias("sale"))
    links = recipients.where("Recipient IS NOT NULL").select(F.col("Lead_Id").cast("string").alias("number"), "Recipient") \
        .distinct()
    buyers = lines.where("day IS NOT NULL").select("number", "day").distinct().join(links, "number")
    credited = buyers.join(last_reads(messages, buyers), ["Recipient", "day"]) \
        .groupBy("number", "day").agg(F.max("last_read").alias("last_read"))
    per_sale = lines.join(credited, ["number", "day"], "left") \
        .groupBy(F.col("last_read.utm_key").alias("utm_key"), F.col("last_read").isNotNull().alias("read_before"), "sale") \
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("revenue"))
    return per_sale.groupBy("utm_key", "read_before").agg(
        F.sum("line_count").alias("line_count"), F.count("sale").alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
