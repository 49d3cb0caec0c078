"""Laws the reports must obey on the real-shaped tables, and independence from partitioning."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tagfunnel import jobs
from tagfunnel.plans import campaign as C
from tagfunnel.plans.model import read_propensity
from tagfunnel.sources.cleaning import Cleaned, clean_invoices, clean_leads, clean_sends
from tagfunnel.sources.feeds import Feeds


def _clean(spark, folder):
    return Cleaned.from_feeds(Feeds(spark, folder))


def test_funnel_and_scorecard_row_laws(spark, data_root):
    c = _clean(spark, os.path.join(data_root, "sf0.01"))
    perf = C.campaign_performance(c.sends, c.leads, c.invoices)
    assert C.campaign_funnel(perf).count() == 6 * perf.count()
    masters = perf.select("Master_Campaign_Name").distinct().count()
    assert C.campaign_scorecard(perf, c.sends, c.invoices).count() == 10 * masters


def test_results_do_not_depend_on_partitioning(spark, data_root):
    f = Feeds(spark, os.path.join(data_root, "odd"))
    a = C.campaign_aging(clean_sends(f.sends), clean_leads(f.leads), clean_invoices(f.invoices))
    b = C.campaign_aging(clean_sends(f.sends.repartition(7)), clean_leads(f.leads.repartition(3)),
                         clean_invoices(f.invoices.repartition(11)))
    # Sums of doubles may differ in their last digits with the order of the rows; all else is equal.
    left, right = (sorted(map(tuple, df.collect()), key=lambda r: repr([v for v in r if not isinstance(v, float)]))
                   for df in (a, b))
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(math.isclose(v, w, rel_tol=1e-9) if isinstance(v, float) and isinstance(w, float) else v == w
                   for v, w in zip(x, y)), (x, y)


def test_control_totals_of_empty_aging_is_one_null_row(spark):
    empty = spark.createDataFrame([], "Lead long, Sale long, Revenue double")
    assert [tuple(r) for r in C.control_totals(empty).collect()] == [(None, None, None)]


def test_propensity_model_beats_majority_on_held_out_rows(spark, data_root):
    slots = read_propensity(Feeds(spark, os.path.join(data_root, "sf0.01")).messages)
    row = slots.first()
    assert row.holdout_auc > 0.5
    assert row.holdout_accuracy >= row.baseline_accuracy
    assert slots.agg(F.sum("messages")).first()[0] == Feeds(spark, os.path.join(data_root, "sf0.01")).messages.count()


def test_latest_lead_state_keeps_the_latest_export_per_lead(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.01")
    state = jobs.lead_latest_state(spark, folder)
    got = {(r.Lead_Id, r.Updated_At) for r in state.select("Lead_Id", "Updated_At").collect()}
    want = set(duckdb.sql(f"SELECT Lead_Id, max(Updated_At) FROM read_parquet('{folder}/crm_leads.parquet') "
                          "GROUP BY 1").fetchall())
    assert got == want and state.count() == len(want)
    raw = Feeds(spark, folder).leads
    assert state.subtract(raw.select(*state.columns)).count() == 0
    again = jobs.lead_latest_state(spark, folder)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)
