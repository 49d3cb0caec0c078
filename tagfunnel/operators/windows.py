"""Window operators: running totals and proportional allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfunnel.functions import ratio


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
                  name: str) -> DataFrame:
    """Cumulative sum of ``value`` per partition up to the current order value (range frame)."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def share_of_group(df: DataFrame, group: Sequence[str], weight: Column) -> Column:
    """weight / sum(weight) over the group, NULL when the group total is 0 or NULL."""
    return ratio(weight, F.sum(weight).over(Window.partitionBy(*group)))


def allocate_by_share(df: DataFrame, totals: DataFrame, on: str, weight: str, total: str,
                      share: str = "share", allocated: str = "allocated") -> DataFrame:
    """Spread each group's ``total`` over its rows in proportion to ``weight``.

    ``df`` holds aggregated rows with a group column ``on``; ``totals`` one row
    per group. The share is the row's weight over the group's summed weight
    (NULL when that sum is 0 or NULL); groups without a total get NULL. The
    window runs over the aggregated rows, one partition per group.
    """
    shared = df.withColumn(share, share_of_group(df, [on], F.col(weight)))
    joined = shared.join(totals.withColumnRenamed(on, "__alloc_on"), shared[on] == F.col("__alloc_on"), "left") \
        .drop("__alloc_on")
    return joined.withColumn(allocated, F.col(share) * F.col(total))
