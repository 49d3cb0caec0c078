"""Physical plans stay on the JVM, never pair rows blindly, and read only needed columns."""

from __future__ import annotations

import os

import pytest

from tagfunnel import jobs

PLANNED = [
    "campaign_rollup_by_key", "control_totals", "lead_campaign_attribution", "lead_sale_lag_pairs",
    "master_campaign_leaderboard", "report_reconciliation", "revenue_share_cost_allocation",
    "send_time_read_rate", "read_rate_by_channel_slot", "read_rate_by_campaign", "best_send_slot_per_campaign",
    "approx_read_delay_quantiles", "approx_recipients_by_campaign", "send_log_reconciliation",
    "utm_key_normalization", "mixed_date_parsing", "brand_normalization", "crm_channel_classification",
    "send_channel_classification", "sale_key_collisions", "unattributed_events", "duplicate_row_report",
    "lead_status_transitions",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_performance_reads_only_needed_columns(spark, data_root):
    from tagfunnel.plans.campaign import campaign_performance
    from tagfunnel.sources.cleaning import Cleaned
    from tagfunnel.sources.feeds import Feeds

    c = Cleaned.from_feeds(Feeds(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(campaign_performance(c.sends, c.leads, c.invoices))
    for wide in ("Notes", "Remarks", "Lead_Email", "lead_phone", "Template_Id"):
        assert f"{wide}:" not in plan, f"{wide} is read but never used"


def test_message_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.approx_read_delay_quantiles(spark, os.path.join(data_root, "sf0.001")))
    assert "IsNotNull(READ)" in plan.split("PushedFilters")[1]
    assert "Recipient" not in plan.split("ReadSchema")[-1]
