"""Operators on small rows built here: allocation, periods, merges, attribution, unpivot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagfunnel.functions import aging_bucket, calendar_month, conversion_period
from tagfunnel.operators.aggregates import lead_status_counts, merge_outer, merge_stacked
from tagfunnel.operators.reshape import funnel_stages
from tagfunnel.operators.windows import allocate_by_share, running_total

D = dt.date


def test_allocation_edge_cases(spark):
    rows = spark.createDataFrame([
        (D(2024, 1, 1), "WhatsApp", 300.0), (D(2024, 1, 1), "Email", 100.0),
        (D(2024, 2, 1), "WhatsApp", 0.0), (None, "RCS", 50.0), (D(2024, 3, 1), "RCS", 10.0),
    ], "m date, ch string, rev double")
    totals = spark.createDataFrame([(D(2024, 1, 1), 80.0), (D(2024, 2, 1), 20.0)], "m date, cost double")
    got = {(r.m, r.ch): (r.share, r.allocated)
           for r in allocate_by_share(rows, totals, "m", "rev", "cost").collect()}
    assert got[(D(2024, 1, 1), "WhatsApp")] == (0.75, 60.0)
    assert got[(D(2024, 1, 1), "Email")] == (0.25, 20.0)
    assert got[(D(2024, 2, 1), "WhatsApp")] == (None, None)
    assert got[(None, "RCS")] == (1.0, None)
    assert got[(D(2024, 3, 1), "RCS")] == (1.0, None)


def test_period_rules_at_month_edges(spark):
    anchor = D(2024, 3, 15)
    days = [D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 31), D(2024, 4, 1), None]
    df = spark.createDataFrame([(d, anchor) for d in days] + [(D(2024, 3, 2), None)], "e date, a date")
    got = [tuple(r) for r in df.select(*[conversion_period(F.col("e"), F.col("a"), rule)
                                         for rule in ("lead_month", "month_end", "send_month")]).collect()]
    assert got == [
        ("Rolling", "Current", None), ("Current", "Current", "Current"), ("Current", "Current", "Current"),
        ("Rolling", "Rolling", "Rolling"), ("Rolling", None, None), ("Rolling", None, None)]


def test_aging_bucket_from_dates_and_calendar_month(spark):
    df = spark.createDataFrame([(D(2024, 3, 5), D(2024, 3, 1)), (D(2024, 2, 1), D(2024, 3, 1))], "e date, s date")
    label, order = aging_bucket(F.col("e"), F.col("s"), "campaign")
    mlabel, morder = aging_bucket(F.col("e"), F.col("s"), "monthly")
    first, text = calendar_month(F.col("e"))
    got = [tuple(r) for r in df.select(label, order, mlabel, morder, first, text).collect()]
    assert got == [("D2-D7", 2, "D2-D7", 2, D(2024, 3, 1), "Mar'24"),
                   ("Pre-Campaign", 0, "Old Campaign", 0, D(2024, 2, 1), "Feb'24")]


def test_status_counts_two_modes(spark):
    # one id is both Qualified and Unqualified, so the exact mode's remainder goes negative
    leads = spark.createDataFrame([(1, "Qualified"), (1, "Unqualified"), (2, "open"), (3, "QUALIFIED "), (4, None)],
                                  "Lead_Id long, Lead_Status string").withColumn("g", F.lit("x"))
    a = lead_status_counts(leads, ["g"], "any_case").first()
    assert (a.Total_Lead, a.Open_Lead, a.Qualified_Lead, a.Unqualified_Lead) == (4, 1, 1, 1)
    e = lead_status_counts(leads, ["g"], "exact").first()
    assert (e.Total_Lead, e.Qualified_Lead, e.Unqualified_Lead) == (4, 1, 1)
    assert e.Total_Lead - e.Qualified_Lead - e.Unqualified_Lead == 2


def test_merges_treat_null_groups_differently(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x long")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y long")
    outer = sorted((tuple(r) for r in merge_outer(left, right, ["k"], ["k"], ["x", "y"]).collect()), key=repr)
    assert outer == sorted([("a", 1, 10), (None, 2, 0), (None, 0, 20)], key=repr)
    stacked = sorted((tuple(r) for r in merge_stacked([left, right], ["k"], ["x", "y"]).collect()), key=repr)
    assert stacked == sorted([("a", 1, 10), (None, 2, 20)], key=repr)


def test_funnel_keeps_null_values_and_running_total(spark):
    df = spark.createDataFrame([("x", None, 3)], "k string, a long, b long")
    rows = [tuple(r) for r in funnel_stages(df, ["k"], [("A", "a"), ("B", "b")]).collect()]
    assert rows == [("x", "A", None, 1), ("x", "B", 3, 2)]
    rt = running_total(spark.createDataFrame([("m", 1, 2), ("m", 3, 5), (None, 1, 7)], "m string, d int, c long"),
                       ["m"], ["d"], "c", "cum")
    assert sorted((tuple(r) for r in rt.collect()), key=repr) == sorted(
        [("m", 1, 2, 2), ("m", 3, 5, 7), (None, 1, 7, 7)], key=repr)
