"""Exact order statistics and latest-row selection without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfunnel.sources.store import work_dir


def lower_median(df: DataFrame, group: Sequence[str], value: str, name: str, width: int = 1_000_000) -> DataFrame:
    """Per group, the whole number at position ceil(n/2) of its n non-null values sorted ascending.

    Nothing is sorted row by row. The rows are counted in bins of ``width``
    values, which tells the bin of the median and its position in there; only
    that bin is then counted value by value. Both passes are partial aggregates,
    so a task holds counts, and never the rows of a group.
    """
    rows = df.where(F.col(value).isNotNull()).select(*group, value).withColumn("__bin", F.floor(F.col(value) / width))

    def reached(counts: DataFrame, order: str) -> DataFrame:
        """The first row of each group at which the running count reaches ``__target``."""
        running = Window.partitionBy(*group).orderBy(order)
        return counts.withColumn("__upto", F.sum("__c").over(running)) \
            .where((F.col("__upto") >= F.col("__target")) & (F.col("__upto") - F.col("__c") < F.col("__target")))

    bins = rows.groupBy(*group, "__bin").agg(F.count(F.lit(1)).alias("__c")) \
        .withColumn("__target", F.ceil(F.sum("__c").over(Window.partitionBy(*group)) / 2))
    middle = reached(bins, "__bin").select(
        *[F.col(g).alias(f"__{g}") for g in group], F.col("__bin").alias("__middle"),
        (F.col("__target") - F.col("__upto") + F.col("__c")).alias("__target"))
    same = F.col("__bin") == F.col("__middle")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    values = rows.join(middle, same).groupBy(*group, value, "__target").agg(F.count(F.lit(1)).alias("__c"))
    return reached(values, value).select(*group, F.col(value).alias(name))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``. Partitions hold one key's rows each."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """(value, ``name``): for every distinct non-null value, how many rows of ``df`` have a smaller one.

    The distinct values are sorted over the whole cluster and checkpointed;
    each adds up the rows before it in its own partition to the total of the
    partitions before, so no task sees more than one partition.
    """
    work_dir(df.sparkSession)
    tally = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__c")) \
        .orderBy(value).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = tally.groupBy("__pid").agg(F.sum("__c").alias("__n")) \
        .select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return tally.withColumn("__inside", F.coalesce(F.sum("__c").over(inside), F.lit(0))).join(parts, "__pid") \
        .select(value, (F.col("__offset") + F.col("__inside")).alias(name))
