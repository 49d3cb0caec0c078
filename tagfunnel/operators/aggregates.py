"""Aggregation operators shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfunnel.functions import money_sum

# Representative attributes of a campaign key, taken as the smallest non-null value.
ROLLUP_ATTRIBUTES = ("Month", "Business", "Channel", "Master_Campaign_Name", "Brand_Name",
                     "UTM_Campaign_Name")


def campaign_rollup(sends: DataFrame) -> DataFrame:
    """One row per campaign key of the cleaned sends, NULL keys forming one row.

    Attributes are the smallest non-null value of each column over the key's
    sends (code-point order), ``Sent_Date`` the earliest send day, and the
    volumes and ``Cost`` are sums that skip NULLs. Spark aggregates partially
    on each partition before the shuffle on the key, so a hot key costs one
    partial row per partition.
    """
    attrs = {c: F.min(c).alias(c) for c in ROLLUP_ATTRIBUTES}
    return sends.groupBy("utm_key").agg(
        attrs["Month"], attrs["Business"], attrs["Channel"], attrs["Master_Campaign_Name"],
        F.min("Sent_Date_clean").alias("Sent_Date"),
        attrs["Brand_Name"], attrs["UTM_Campaign_Name"],
        F.sum("Sent").alias("Sent"),
        F.sum("Delivered").alias("Delivered"),
        F.sum("Open_Count").alias("Opened"),
        F.sum("Click_Count").alias("Clicked"),
        money_sum(F.col("Cost")).alias("Cost"),
    )


def distinct_id_counts(df: DataFrame, by: Sequence[str], id_col: str, total: str,
                       conditions: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct ids per group, in total and for each condition.

    Several ``countDistinct(when(cond, id))`` in one aggregate make Spark
    replicate every row once per distinct expression. Grouping by (group, id)
    first with one flag per condition, then counting, needs a single shuffle
    on (group, id), which also spreads a hot group over all partitions.
    NULL ids are not counted.
    """
    conditions = dict(conditions or {})
    per_id = df.groupBy(*by, id_col).agg(
        *[F.max(cond.cast("int")).alias(f"__{name}") for name, cond in conditions.items()]
    ) if conditions else df.select(*by, id_col).distinct()
    present = F.col(id_col).isNotNull()
    return per_id.groupBy(*by).agg(
        F.count(id_col).alias(total),
        *[F.count_if(present & (F.col(f"__{name}") == 1)).alias(name) for name in conditions],
    )


def lead_status_counts(leads: DataFrame, by: Sequence[str], mode: str = "any_case") -> DataFrame:
    """Distinct leads per group in total and by status.

    ``any_case`` matches the lower-cased status against ``open``,
    ``qualified`` and ``unqualified`` and counts Open explicitly. ``exact``
    matches ``Qualified`` and ``Unqualified`` as written and leaves Open to
    the caller as the remainder (which can go negative when one id has both).
    Neither trims.
    """
    status = F.col("Lead_Status")
    if mode == "any_case":
        lowered = F.lower(status)
        conditions = {"Open_Lead": lowered == "open", "Qualified_Lead": lowered == "qualified",
                      "Unqualified_Lead": lowered == "unqualified"}
    elif mode == "exact":
        conditions = {"Qualified_Lead": status == "Qualified", "Unqualified_Lead": status == "Unqualified"}
    else:
        raise ValueError(f"unknown status mode {mode!r}")
    return distinct_id_counts(leads, by, "Lead_Id", "Total_Lead", conditions)


def sale_totals(df: DataFrame, by: Sequence[str], key: Column, sales: str = "Sale",
                revenue: str = "Revenue", amount: str = "Invoice_billing_amount") -> DataFrame:
    """Distinct sale keys and summed amounts per group; repeated lines add revenue only."""
    return df.groupBy(*by).agg(
        F.countDistinct(key).alias(sales),
        money_sum(F.col(amount)).alias(revenue),
    )


def merge_stacked(facts: Sequence[DataFrame], by: Sequence[str], measures: Sequence[str],
                  presence: bool = False) -> DataFrame:
    """Stack zero-padded aggregates and re-sum them per group.

    Unlike a full outer join, NULL group values merge with each other. With
    ``presence`` each input also contributes a flag ``__side<i>`` telling
    whether that side had a row in the group.
    """
    types = {}
    for f in facts:
        for m in measures:
            if m in f.columns and m not in types:
                types[m] = f.schema[m].dataType
    padded = []
    for i, f in enumerate(facts):
        cols = [F.col(c) for c in by]
        for m in measures:
            cols.append(F.col(m).alias(m) if m in f.columns else F.lit(0).cast(types[m]).alias(m))
        if presence:
            for j in range(len(facts)):
                cols.append(F.lit(i == j).alias(f"__side{j}"))
        padded.append(f.select(*cols))
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    aggs = [F.sum(m).alias(m) for m in measures]
    if presence:
        aggs += [F.max(f"__side{j}").alias(f"__side{j}") for j in range(len(facts))]
    return stacked.groupBy(*by).agg(*aggs)


def merge_outer(left: DataFrame, right: DataFrame, on: Sequence[str],
                dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Full outer merge of two aggregates on ``on`` (NULLs never equal).

    Dimensions are taken from the left row, else the right one; measures are
    zero-filled.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for c in on:
        eq = F.col(f"l.{c}") == F.col(f"r.{c}")
        cond = eq if cond is None else cond & eq
    joined = l.join(r, cond, "full")
    cols = [F.coalesce(F.col(f"l.{d}"), F.col(f"r.{d}")).alias(d) for d in dims]
    for m in measures:
        side = "l" if m in left.columns else "r"
        col = F.col(f"{side}.{m}")
        cols.append(F.coalesce(col, F.lit(0).cast((left if side == "l" else right).schema[m].dataType)).alias(m))
    return joined.select(*cols)
