"""Journeys, tag repair, audiences and read-share shifts against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tagfunnel import jobs
from tagfunnel.plans.tags import campaign_tag_repair, close_pairs
from tagfunnel.sources.cleaning import clean_sends


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_tag_repair_equals_comparing_all_keys(spark, limit):
    rng = np.random.default_rng(1)
    sent = ["diwali_sale", "diwali_sale2", "été", "ab", "a", *["".join(rng.choice(list("abc"), 6)) for _ in range(30)]]
    used = ["diwali_sal", "DIWALI_SALE ", "diwli_sale", "t", "b", "", None, "zzzzzz", "éte",
            *["".join(rng.choice(list("abcd"), rng.integers(4, 9))) for _ in range(60)]]
    leads, lines = used * 2, used[5:]
    got = campaign_tag_repair(*[spark.createDataFrame([(k,) for k in keys], f"{name} string") for keys, name in (
        (sent, "UTM_Campaign_Name"), (leads, "Final_UTM_Campaign"), (lines, "Final_UTM_Campaign"))], limit)
    counts = [Counter((k or "").strip().lower() for k in keys) for keys in (leads, lines)]
    want = set()
    for key in {*counts[0], *counts[1]} - {"", *sent}:
        near = sorted((_distance(key, s), s) for s in set(sent))
        ties = [s for d, s in near if d == near[0][0]] if near[0][0] <= limit else []
        want.add((key, counts[0][key], counts[1][key], near[0][0] if ties else None, len(ties), ties[0] if len(ties) == 1 else None))
    assert {tuple(r) for r in got.collect()} == want and any(r[5] for r in want)


def test_variants_are_joined_without_a_broadcast(spark):
    texts = spark.createDataFrame([("spring",), ("sprig",)], "text string")
    plan = close_pairs(texts, texts, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _score(m: int, r: int) -> float:
    return sum(n * np.log(n / m) for n in (r, m - r) if n)


def test_audience_overlap_is_close_to_exact_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sets = defaultdict(set)
    for key, who in duckdb.sql(f"SELECT lower(trim(UTM_Campaign_Name)), Recipient FROM '{folder}/message_log.parquet' WHERE Recipient IS NOT NULL "
                               "AND UTM_Campaign_Name IS NOT NULL AND SENT >= '2024-03-01' AND SENT < '2024-06-01'").fetchall():
        sets[key].add(who)
    own = sets.pop("always_on_wa_broadcast")
    got = {r.utm_key: tuple(r)[1:] for r in jobs.audience_overlap(spark, folder).collect()}
    assert got == {k: (len(s), len(own), len(s | own), len(s & own)) for k, s in sets.items()}
    other = {r.campaign_recipients for r in jobs.audience_overlap(spark, folder, "never sent").collect()}
    assert other == {0.0}
