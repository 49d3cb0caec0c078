"""Runnable jobs: each takes a Spark session and a data folder holding the raw feeds.

The folder holds ``campaign_sends``, ``crm_leads``, ``invoice_lines`` and
``message_log`` as Parquet, and for the jobs that link them ``recipient_leads``
and ``template_catalog``. Jobs that store a table write it under the
session's ``spark.checkpoint.dir`` (see :func:`tagfunnel.sources.store.work_dir`)
and return the stored table read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tagfunnel.plans import audiences as A
from tagfunnel.plans import campaign as C
from tagfunnel.plans import conversion as CV
from tagfunnel.plans import customers as CU
from tagfunnel.plans import journeys as J
from tagfunnel.plans import leads as LD
from tagfunnel.plans import messages as MS
from tagfunnel.plans import monthly as M
from tagfunnel.plans import outcomes as O
from tagfunnel.plans import quality as Q
from tagfunnel.plans import refresh as R
from tagfunnel.plans import retention as RT
from tagfunnel.plans.model import read_propensity
from tagfunnel.plans.tags import campaign_tag_repair as repair_campaign_tags
from tagfunnel.sources.cleaning import ReportInputs, clean_invoices, clean_leads, clean_sends
from tagfunnel.sources.feeds import INVOICES, LEADS, MESSAGES, SENDS, Feeds, feed_path
from tagfunnel.sources.store import TableStore, work_dir
from tagfunnel.sources.workbook import FEED_TABS, read_workbook_tab


def _paths(data_dir: str) -> tuple[str, str, str]:
    return feed_path(data_dir, SENDS), feed_path(data_dir, LEADS), feed_path(data_dir, INVOICES)


def _clean(spark: SparkSession, data_dir: str) -> ReportInputs:
    """Cleaned report columns of a data folder, read from the feeds as they are now.

    A malformed ``Sent_Date`` or ``created`` fails the reports that read its feed.
    """
    return ReportInputs(Feeds(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    """Stored tables of one data folder, under the session's shared work folder."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, work_dir(spark, "tables", digest))


# Ingest ---------------------------------------------------------------------------------------

def ingest_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the send sheet and store it; a malformed Sent_Date fails the job."""
    return _store(spark, data_dir).replace("sends_clean", clean_sends(Feeds(spark, data_dir).sends))


def ingest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lead export and store it."""
    return _store(spark, data_dir).replace("leads_clean", clean_leads(Feeds(spark, data_dir).leads))


def ingest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice export (bound by position) and store it; a malformed created fails the job."""
    return _store(spark, data_dir).replace("invoices_clean", clean_invoices(Feeds(spark, data_dir).invoices))


def ingest_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log with its declared schema and store it unchanged."""
    return _store(spark, data_dir).replace("message_log", Feeds(spark, data_dir).messages)


def ingest_workbook(spark: SparkSession, workbooks: str) -> DataFrame:
    """Store the raw lead, send and invoice tables from the tabs of all workbooks in a folder; returns the invoice lines."""
    store = _store(spark, workbooks)
    for name, (cells, schema) in FEED_TABS.items():
        store.replace(name, read_workbook_tab(spark, workbooks, cells, schema))
    return store.read(INVOICES)


# Campaign grain -------------------------------------------------------------------------------

def campaign_rollup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign key of the cleaned sends."""
    from tagfunnel.operators.aggregates import campaign_rollup

    return campaign_rollup(_clean(spark, data_dir).sends)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship per-key performance table, stored."""
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("campaign_performance", C.campaign_performance(c.sends, c.leads, c.invoices))


def campaign_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("campaign_aging", C.campaign_aging(c.sends, c.leads, c.invoices))


def campaign_brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("campaign_brand_mix", C.campaign_brand_mix(c.sends, c.leads, c.invoices))


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored in sorted files and returned in the stated order."""
    c = _clean(spark, data_dir)
    curve = C.conversion_curve(c.sends, c.leads, c.invoices)
    return _store(spark, data_dir).replace("conversion_curve", curve).orderBy(*C.CURVE_ORDER)


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the stored performance table, then stores the scorecard."""
    c = _clean(spark, data_dir)
    store = _store(spark, data_dir)
    perf = store.replace("campaign_performance", C.campaign_performance(c.sends, c.leads, c.invoices))
    return store.replace("campaign_scorecard", C.campaign_scorecard(perf, c.sends, c.invoices))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A view of six funnel stages over the stored performance table."""
    c = _clean(spark, data_dir)
    store = _store(spark, data_dir)
    perf = store.replace("campaign_performance", C.campaign_performance(c.sends, c.leads, c.invoices))
    return C.campaign_funnel(perf)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return C.control_totals(C.campaign_aging(c.sends, c.leads, c.invoices))


def lead_campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return C.lead_campaign_attribution(c.leads, c.sends)


def invoice_campaign_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("invoice_campaign_mapping", C.invoice_campaign_mapping(c.invoices, c.sends))


def lead_sale_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return C.lead_sale_lag_pairs(c.leads, c.invoices)


def master_campaign_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    c = _clean(spark, data_dir)
    return C.master_campaign_leaderboard(C.campaign_performance(c.sends, c.leads, c.invoices), k)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of leads, sales and revenue across the five reports that carry them."""
    c = _clean(spark, data_dir)
    inputs = TableStore(spark, work_dir(spark, "reconciliation", uuid.uuid4().hex))
    s, l, i = (inputs.replace(name, df) for name, df in ((SENDS, c.sends), (LEADS, c.leads), (INVOICES, c.invoices)))
    return R.reconcile_reports(C.campaign_performance(s, l, i), C.campaign_aging(s, l, i),
                               M.monthly_channel_kpis(s, l, i), M.monthly_aging(s, l, i),
                               M.monthly_financial_summary(s, l, i))


# Month and day grain ------------------------------------------------------------------------

def monthly_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("monthly_channel_kpis", M.monthly_channel_kpis(c.sends, c.leads, c.invoices))


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A view of six funnel stages over the stored monthly KPI table."""
    c = _clean(spark, data_dir)
    store = _store(spark, data_dir)
    kpis = store.replace("monthly_channel_kpis", M.monthly_channel_kpis(c.sends, c.leads, c.invoices))
    return M.monthly_funnel(kpis)


def daily_send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("daily_send_outcomes", M.daily_send_outcomes(c.sends, c.leads, c.invoices))


def monthly_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("monthly_aging", M.monthly_aging(c.sends, c.leads, c.invoices))


def monthly_campaign_mix(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("monthly_campaign_mix",
                                 M.monthly_campaign_mix(c.sends, c.leads, c.invoices, as_of))


def monthly_brand_contribution(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    c = _clean(spark, data_dir)
    return _store(spark, data_dir).replace("monthly_brand_contribution",
                                 M.monthly_brand_contribution(c.leads, c.invoices, as_of))


def monthly_financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored in sorted files and returned in the stated order."""
    c = _clean(spark, data_dir)
    summary = M.monthly_financial_summary(c.sends, c.leads, c.invoices)
    return _store(spark, data_dir).replace("monthly_financial_summary", summary).orderBy(*M.SUMMARY_ORDER)


def revenue_share_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return M.revenue_share_cost_allocation(c.sends, c.invoices)


# Leads --------------------------------------------------------------------------------------

def lead_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the leads of each creation month and channel that bought within 30, 60 and 90 days."""
    f = Feeds(spark, data_dir)
    return LD.lead_cohort_conversion(f.leads, f.invoices)


def lead_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every lead, by shared phone numbers and e-mail addresses."""
    return LD.lead_identity_resolution(Feeds(spark, data_dir).leads)


def lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lead exports into the stored status history and return the stored table.

    The statuses seen at each export time are stored beside it: a late export
    can split a period, which the periods alone would not tell.
    """
    store = _store(spark, data_dir)
    seen = Feeds(spark, data_dir).leads.select("Lead_Id", "Updated_At", "Lead_Status")
    if store.exists("lead_status_sightings"):
        seen = seen.unionByName(store.read("lead_status_sightings"))
    seen = store.replace("lead_status_sightings", LD.status_sightings(seen))
    return store.replace("lead_status_history", LD.lead_status_history(seen))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice revenue shared among the campaigns that brought the buyer in."""
    f = Feeds(spark, data_dir)
    return LD.multi_touch_attribution(f.leads, f.invoices)


def lead_conversion_score(spark: SparkSession, data_dir: str, cut_off: str = "2024-06-01") -> DataFrame:
    """Learn and store the conversion model, then score the leads that started on or after ``cut_off`` with it."""
    f, store, day = Feeds(spark, data_dir), _store(spark, data_dir), _dt.date.fromisoformat(cut_off)
    name, version = "lead_conversion_model", f"v-{uuid.uuid4().hex}"
    CV.learn_conversion(f.leads, f.invoices, day).save(f"{store.root}/{name}/{version}")
    store.publish(name, version)
    return CV.lead_conversion_score(PipelineModel.load(store.current_path(name)), f.leads, f.invoices, day)


def time_to_sale_curve(spark: SparkSession, data_dir: str, as_of: str = "2024-09-30") -> DataFrame:
    """Share of each master campaign's leads that has bought by each day, with open leads counted fairly."""
    f = Feeds(spark, data_dir)
    return J.time_to_sale_curve(clean_sends(f.sends), f.leads, f.invoices, as_of)


def last_message_before_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last message of its campaign before each lead row."""
    f = Feeds(spark, data_dir)
    return J.last_message_before_lead(f.leads, f.messages)


def removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that would be lost without each master campaign."""
    f = Feeds(spark, data_dir)
    return J.removal_attribution(clean_sends(f.sends), f.leads, f.invoices)


def campaign_tag_repair(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The sent campaign that each unknown tag of leads and invoices most likely meant."""
    f = Feeds(spark, data_dir)
    return repair_campaign_tags(f.sends, f.leads, f.invoices, max_distance)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, sales and revenue scores of every customer."""
    return CU.customer_value_scores(clean_invoices(Feeds(spark, data_dir).invoices))


def read_to_sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines credited to the message that their buyer read last before buying."""
    f = Feeds(spark, data_dir)
    return O.read_to_sale_attribution(f.messages, f.recipients, f.invoices)


def personal_data_expiry(spark: SparkSession, data_dir: str, cut_off: str = "2024-08-01") -> DataFrame:
    """Store leads and invoice lines without the contact data of people inactive since ``cut_off``; returns the leads."""
    f, store, day = Feeds(spark, data_dir), _store(spark, data_dir), _dt.date.fromisoformat(cut_off)
    expired = store.replace("expired_leads", RT.expired_leads(f.leads, f.invoices, day))
    store.replace("retained_invoice_lines", RT.remove_line_contacts(f.invoices, expired, day))
    return store.replace("retained_leads", RT.remove_lead_contacts(f.leads, expired))


# Refresh ------------------------------------------------------------------------------------

def publish_report_catalog(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh all tables and name them and the funnel views in the catalog; (relation_name, row_count) for each."""
    return R.publish_report_catalog(spark, *_paths(data_dir), work_dir(spark, "catalog"), as_of)


def refresh_all_reports(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild and publish all fifteen stored tables; (table_name, row_count) per table."""
    return R.refresh_all_reports(spark, *_paths(data_dir), work_dir(spark, "refresh"), as_of)


def campaign_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    run = f"campaign-{R.run_id_for(spark, list(_paths(data_dir)), 'campaign')}-{uuid.uuid4().hex[:6]}"
    return R.campaign_reports_refresh(spark, c.sends, c.leads, c.invoices, work_dir(spark, "campaign-refresh"), run)


def monthly_reports_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    c = _clean(spark, data_dir)
    as_of = as_of or _dt.date.today().isoformat()
    run = f"monthly-{R.run_id_for(spark, list(_paths(data_dir)), as_of)}-{uuid.uuid4().hex[:6]}"
    return R.monthly_reports_refresh(spark, c.sends, c.leads, c.invoices, work_dir(spark, "monthly-refresh"),
                                     run, as_of)


# Messages -----------------------------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).messages


def send_time_read_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.send_time_read_rate(_messages(spark, data_dir))


def read_rate_by_channel_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.read_rate_by_channel_slot(_messages(spark, data_dir))


def read_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.read_rate_by_campaign(_messages(spark, data_dir))


def best_send_slot_per_campaign(spark: SparkSession, data_dir: str, min_sent: int = 100) -> DataFrame:
    return MS.best_send_slot_per_campaign(_messages(spark, data_dir), min_sent)


def read_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.read_delay_by_hour(_messages(spark, data_dir))


def approx_read_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.approx_read_delay_quantiles(_messages(spark, data_dir))


def approx_recipients_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.approx_recipients_by_campaign(_messages(spark, data_dir))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message log and store it."""
    return _store(spark, data_dir).replace("message_dedup", MS.message_dedup(_messages(spark, data_dir)))


def contact_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.contact_fatigue_curve(_messages(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str, campaign: str = "always_on_wa_broadcast",
                     from_day: str = "2024-03-01", to_day: str = "2024-05-31") -> DataFrame:
    """Store the audience summaries per campaign and day, then compare the campaign's audience with all others."""
    summaries = _store(spark, data_dir).replace("audience_summaries", A.audience_summaries(_messages(spark, data_dir)))
    return A.audience_overlap(summaries, campaign, from_day, to_day)


def read_rate_shifts(spark: SparkSession, data_dir: str, penalty: float = 3.0) -> DataFrame:
    """Days on which a campaign's read share moved to another level."""
    return A.read_rate_shifts(_messages(spark, data_dir), penalty)


def template_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the send sheet spent on each message template, and how often its messages were read."""
    f = Feeds(spark, data_dir)
    return O.template_performance(f.sends, f.templates, f.messages)


def send_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return MS.send_log_reconciliation(c.sends, _messages(spark, data_dir))


def read_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the read-propensity model and return its scored send slots with held-out quality."""
    return read_propensity(_messages(spark, data_dir))


# Quality ------------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


def utm_key_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _raw(spark, data_dir)
    return Q.utm_key_normalization(f.sends, f.leads, f.invoices)


def mixed_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _raw(spark, data_dir)
    return Q.mixed_date_parsing(f.leads, f.invoices)


def brand_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _raw(spark, data_dir)
    return Q.brand_normalization(f.sends, f.leads, f.invoices)


def crm_channel_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _raw(spark, data_dir)
    return Q.crm_channel_classification(f.leads, f.invoices)


def send_channel_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.send_channel_classification(_raw(spark, data_dir).sends)


def sale_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sale_key_collisions(_raw(spark, data_dir).invoices)


def unattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return Q.unattributed_events(c.sends, c.leads, c.invoices)


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse-failure counts per feed column; rows failing a strict date go to quarantine tables."""
    f = _raw(spark, data_dir)
    bad_sends, bad_lines = Q.malformed_strict_days(f.sends, f.invoices)
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, work_dir(spark, "quarantine", digest))
    store.replace("campaign_sends", bad_sends)
    store.replace("invoice_lines", bad_lines)
    return Q.feed_validation_report(f.sends, f.leads, f.invoices)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _raw(spark, data_dir)
    return Q.duplicate_row_report({SENDS: f.sends, LEADS: f.leads, INVOICES: f.invoices,
                                   MESSAGES: f.messages})


def invoice_lead_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct invoice-to-lead links through Lead_Number, per campaign key of the line."""
    return Q.invoice_lead_match(_raw(spark, data_dir).invoices, _clean(spark, data_dir).leads)


def campaign_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign keys whose send rows disagree on their attributes."""
    return Q.campaign_key_drift(_clean(spark, data_dir).sends)


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.lead_status_transitions(_raw(spark, data_dir).leads)


def lead_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lead export into the stored latest-state table and return the stored table."""
    store = _store(spark, data_dir)
    stored = store.read("lead_latest_state") if store.exists("lead_latest_state") else None
    merged = Q.merge_lead_state(stored, _raw(spark, data_dir).leads)
    return store.replace("lead_latest_state", merged)


__all__ = [n for n, v in list(globals().items())
           if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")]
