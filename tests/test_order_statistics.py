"""Exact medians against brute force, sketches against their error bounds, on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tagfunnel.operators.ranking import lower_median
from tagfunnel.plans import messages as MS
from tagfunnel.sources.feeds import MESSAGE_SCHEMA


@pytest.mark.parametrize("width", [1, 7, 1_000_000])
def test_lower_median_matches_sorting(spark, width):
    rng = random.Random(5)
    rows = [(g, rng.randint(-50, 500)) for g in range(7) for _ in range(rng.randint(1, 300))]
    rows += [(7, None), (7, 3), (8, 4), (8, 4), (8, 9), (8, 9)]
    df = spark.createDataFrame(rows, "g int, v long").repartition(5)
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m", width).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want[g] = vals[math.ceil(len(vals) / 2) - 1]
    assert got == want


def _log(n, seed=3):
    """Made-up message log: random send times, channels, recipients and read delays."""
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        sent = t0 + dt.timedelta(seconds=rng.randint(0, 86400 * 20), microseconds=rng.randint(0, 999999))
        read = sent + dt.timedelta(seconds=rng.randint(-30, 7200), microseconds=rng.randint(0, 999999)) \
            if rng.random() < 0.6 else None
        out.append((i, f"Tag{i % 4} ", f"+{rng.randint(0, 3000)}", rng.choice(["WhatsApp", "RCS", None]), "t", "s",
                    sent, None, read, sent))
    return out


def test_read_delay_median_and_mean_are_exact(spark):
    rows = _log(4000)
    got = {r.Hour: r for r in MS.read_delay_by_hour(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    by_hour = {}
    for r in rows:
        if r[8] is not None:
            d = r[8] - r[6]
            by_hour.setdefault(r[6].hour, []).append(d.days * 86400_000000 + d.seconds * 1_000000 + d.microseconds)
    assert set(got) == set(by_hour)
    for h, ds in by_hour.items():
        ds.sort()
        assert got[h].Read_Count == len(ds)
        assert got[h].median_delay_s == ds[math.ceil(len(ds) / 2) - 1] / 1e6
        assert abs(got[h].mean_delay_s - sum(ds) / len(ds) / 1e6) < 1e-6


def test_quantile_sketch_stays_within_rank_band(spark):
    rows = _log(6000, seed=11)
    got = {r.Channel: r for r in MS.approx_read_delay_quantiles(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for ch in ("WhatsApp", "RCS", None):
        ds = sorted((r[8] - r[6]).total_seconds() for r in rows if r[8] is not None and r[3] == ch)
        n = len(ds)
        assert got[ch].reads == n
        for q, v in ((0.5, got[ch].p50_s), (0.9, got[ch].p90_s), (0.99, got[ch].p99_s)):
            lo = ds[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = ds[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo - 1e-6 <= v <= hi + 1e-6


def test_distinct_recipient_estimate_within_five_percent(spark):
    rows = _log(20000, seed=2)
    got = {r.utm_key: r for r in MS.approx_recipients_by_campaign(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for key in {r[1].strip().lower() for r in rows}:
        exact = len({r[2] for r in rows if r[1].strip().lower() == key})
        assert abs(got[key].recipients - exact) <= 0.05 * exact
        assert got[key].messages == sum(1 for r in rows if r[1].strip().lower() == key)


def test_best_slot_prefers_share_then_volume(spark):
    t = dt.datetime
    rows = []
    mid = 0
    for day, hour, sent, read in ((7, 10, 4, 2), (8, 11, 8, 4), (9, 12, 3, 3)):
        for k in range(sent):
            mid += 1
            s = t(2024, 1, day, hour, k)
            rows.append((mid, "k", "r", "c", "t", "s", s, None, s if k < read else None, s))
    best = MS.best_send_slot_per_campaign(spark.createDataFrame(rows, MESSAGE_SCHEMA), min_sent=4).collect()
    assert [(r.Day_Number, r.Hour, r.Sent_Count, r.Read_Count) for r in best] == [(2, 11, 8, 4)]
    assert F is not None
