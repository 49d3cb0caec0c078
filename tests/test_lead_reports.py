"""Cohort conversion, identity and money sums on rows worked out by hand; all contact data is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagfunnel.functions import money_sum
from tagfunnel.operators.components import connected_components


def test_money_sums_keep_amounts_of_any_size(spark):
    for amounts, total in (([1e33, 5.0], 1e33), ([3e-7] * 4, 1.2e-6), ([9e31] * 3, 2.7e32), ([None, None], None)):
        got = spark.createDataFrame([(a,) for a in amounts], "x double").agg(money_sum(F.col("x"))).first()[0]
        assert got == total if total is None else abs(got - total) <= 1e-9 * total


def test_components_of_long_chains_and_stars(spark):
    chain = [(i * 7919 % 211, (i + 1) * 7919 % 211) for i in range(150)]
    star = [(1000 + i, 5000) for i in range(200)]
    links = spark.createDataFrame(chain + star + [(7000, 7000), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    nodes = {n for pair in chain for n in pair}
    assert got == {n: min(nodes) for n in nodes} | {n: 1000 for n in [5000, *range(1000, 1200)]}
