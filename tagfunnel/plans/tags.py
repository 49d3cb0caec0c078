"""Repairing campaign tags that match no send because of a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import normalize_key

VARIANT_TASKS = 64


def deletion_variants(text: Column, deletions: int) -> Column:
    """The text and all that is left of it after removing up to ``deletions`` characters, each once."""
    def without_one(word: Column) -> Column:
        cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), lambda i: F.concat(
            F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
        return F.when(F.length(word) > 0, cuts).otherwise(F.array(word))

    variants = F.array(text)
    for _ in range(deletions):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, without_one))))
    return variants


def close_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """(text, other, distance) of the texts of two tables at most ``max_distance`` edits apart; each holds ``text`` once.

    Two texts that few edits turn into each other have a variant in common after as many deletions, so an ordinary
    join on the variants finds all candidates without comparing every text with every other. A text has hundreds of
    variants, so few texts make many rows: they are dealt to ``VARIANT_TASKS`` tasks first, and neither side is
    broadcast, which Spark would decide by the size of the texts alone.
    """
    def indexed(df: DataFrame, name: str) -> DataFrame:
        return df.repartition(VARIANT_TASKS, "text") \
            .select(F.col("text").alias(name), F.explode(deletion_variants(F.col("text"), max_distance)).alias("variant"))

    return indexed(left, "text").join(indexed(right, "other").hint("merge"), "variant").select("text", "other").distinct() \
        .withColumn("distance", F.levenshtein("text", "other")).where(F.col("distance") <= max_distance)


def campaign_tag_repair(sends: DataFrame, leads: DataFrame, invoices: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every key of leads or invoices that was never sent, the sent key that it most likely meant.

    Takes the raw feeds. Only a single nearest key within ``max_distance`` edits is a repair; of several equally
    near ones their number is given. Empty and NULL keys are left out.
    """
    def keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(normalize_key(F.col(column)).alias("utm_key")).where("utm_key <> ''")

    none = F.lit(0).cast("long")
    used = keys(leads, "Final_UTM_Campaign").groupBy("utm_key").agg(F.count(F.lit(1)).alias("lead_rows")) \
        .withColumn("invoice_rows", none).unionByName(
            keys(invoices, "Final_UTM_Campaign").groupBy("utm_key").agg(F.count(F.lit(1)).alias("invoice_rows"))
            .withColumn("lead_rows", none)).groupBy("utm_key") \
        .agg(F.sum("lead_rows").alias("lead_rows"), F.sum("invoice_rows").alias("invoice_rows"))
    sent = keys(sends, "UTM_Campaign_Name").distinct()
    unknown = used.join(sent, "utm_key", "left_anti")
    texts = [df.select(F.col("utm_key").alias("text")) for df in (unknown, sent)]
    nearest = close_pairs(*texts, max_distance).groupBy("text", "distance") \
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("other").alias("other")).groupBy("text") \
        .agg(F.min(F.struct("distance", "candidates", "other")).alias("best")).withColumnRenamed("text", "utm_key")
    return unknown.join(nearest, "utm_key", "left").select(
        "utm_key", "lead_rows", "invoice_rows", "best.distance", F.coalesce("best.candidates", none).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.other")).alias("repaired_key"))
