"""Lead-to-invoice lag counts against plain enumeration of every (lead, line) pair.

The rows are made up for the test: a few keys, a few days, and ids that recur
on several days, so every branch of the reduced counting is exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tagfunnel.plans import campaign as C


def _data(seed=9):
    rng = random.Random(seed)
    day0 = dt.date(2024, 3, 1)
    leads, lines = [], []
    for _ in range(400):
        key = rng.choice(["k1", "k2", "k3", None])
        lid = rng.randint(1, 60)
        date = day0 + dt.timedelta(days=rng.randint(0, 12)) if rng.random() > 0.05 else None
        leads.append((lid, key, date))
    for _ in range(300):
        key = rng.choice(["k1", "k2", "k3", None])
        inv = str(rng.randint(1, 40))
        model = rng.choice(["A", "B", None])
        date = day0 + dt.timedelta(days=rng.randint(-3, 15)) if rng.random() > 0.05 else None
        number = inv if rng.random() > 0.03 else None
        lines.append((number, model, key, date))
    return leads, lines


def _brute(leads, lines):
    pairs = defaultdict(lambda: {"sales": set(), "leads": set(), "pairs": set()})
    for lid, lk, ld in leads:
        for number, model, ik, idate in lines:
            if lk is None or lk != ik or ld is None or idate is None:
                continue
            lag = max((idate - ld).days, 1)
            sk = None if number is None else f"{number}_{model or 'NA'}"
            cell = pairs[(lk, lag)]
            cell["leads"].add(lid)
            if sk is not None:
                cell["sales"].add(sk)
                cell["pairs"].add((lid, sk))
    return {k: (len(v["sales"]), len(v["leads"]), len(v["pairs"])) for k, v in pairs.items()}


def test_lag_pairs_equal_enumeration(spark):
    leads, lines = _data()
    ldf = spark.createDataFrame(leads, "Lead_Id long, utm_key string, Lead_Date date").repartition(4)
    idf = spark.createDataFrame(lines, "Invoice_number string, Invoice_model_number string, utm_key string, "
                                       "Invoice_Date date").repartition(3)
    got = {(r.utm_key, r.lag): (r.sales, r.leads, r.pair_count) for r in C.lead_sale_lag_pairs(ldf, idf).collect()}
    assert got == _brute(leads, lines)


def test_conversion_curve_equals_enumeration(spark):
    leads, lines = _data(seed=4)
    masters = {"k1": "M1", "k2": "M1", "k3": "M2"}
    sends = spark.createDataFrame(
        [(k, m, dt.date(2024, 3, 1)) for k, m in masters.items()] + [("k4", "M2", dt.date(2024, 3, 2))],
        "utm_key string, Master_Campaign_Name string, Sent_Date_clean date")
    for c in ("Month", "Business", "Channel", "Brand_Name", "UTM_Campaign_Name"):
        sends = sends.withColumn(c, F.lit(None).cast("string"))
    for c in ("Sent", "Delivered", "Open_Count", "Click_Count"):
        sends = sends.withColumn(c, F.lit(1).cast("long"))
    sends = sends.withColumn("Cost", F.lit(1.0))
    ldf = spark.createDataFrame(leads, "Lead_Id long, utm_key string, Lead_Date date")
    idf = spark.createDataFrame(lines, "Invoice_number string, Invoice_model_number string, utm_key string, "
                                       "Invoice_Date date")
    got = [tuple(r) for r in C.conversion_curve(sends, ldf, idf).collect()]

    conv = defaultdict(set)
    for lid, lk, ld in leads:
        for number, model, ik, idate in lines:
            if lk is None or lk != ik or ld is None or idate is None:
                continue
            m = masters.get(lk)
            conv[(m, max((idate - ld).days, 1))]
            if number is not None:
                conv[(m, max((idate - ld).days, 1))].add(f"{number}_{model or 'NA'}")
    dated = defaultdict(set)
    for lid, lk, ld in leads:
        if ld is not None and lk in masters:
            dated[masters[lk]].add(lid)
    want, running = [], {}
    for (m, lag) in sorted(conv, key=lambda x: (x[0] is not None, x[0] or "", x[1])):
        running[m] = running.get(m, 0) + len(conv[(m, lag)])
        pct = running[m] / len(dated[m]) if m is not None and dated[m] else None
        want.append((m, lag, len(conv[(m, lag)]), running[m], pct))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-12
