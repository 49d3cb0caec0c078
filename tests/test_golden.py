"""A 15-row dataset with results worked out by hand from the report rules.

All rows are made up for the test: three sends of two campaigns, five leads,
three invoice lines and four messages, all in 2024.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagfunnel.plans import campaign as C
from tagfunnel.plans import messages as MS
from tagfunnel.sources.cleaning import clean_invoices, clean_leads, clean_sends
from tagfunnel.sources.feeds import INVOICE_COLUMNS, INVOICE_SCHEMA, MESSAGE_SCHEMA

D = dt.date
SEND_SCHEMA = ("Month string, Business string, Channel string, Master_Campaign_Name string, Brand_Name string, "
               "UTM_Campaign_Name string, Sent_Date string, Sent long, Delivered long, Open_Count long, "
               "Click_Count long, Spend string")
LEAD_SCHEMA = ("Lead_Id long, Final_UTM_Campaign string, Lead_Created_At string, Close_Date string, "
               "Lead_Brand string, Lead_Status string, Marketing_Source string, Marketing_Medium string")


@pytest.fixture(scope="module")
def feeds(spark):
    sends = spark.createDataFrame([
        ("2024-01", "Retail", "WhatsApp", "Alpha", "Acme", " A1 ", "2024-01-10", 100, 90, 50, 10, "200"),
        ("2024-01", "Retail", "WhatsApp", "Alpha", "Acme", "a1", "2024-01-20", 100, 80, 40, 10, "100"),
        ("2024-02", "Retail", "Email", "Beta", "Zen", "B1", "2024-02-05", 50, 50, 20, 5, "n/a"),
    ], SEND_SCHEMA)
    leads = spark.createDataFrame([
        (1, "A1", "2024-01-11 09:00:00", None, "acme", "Qualified", "gupshup", None),
        (2, "a1", "15-01-2024", None, " ACME", "open", "whatsapp", None),
        (3, "a1", "2024-02-02", None, "zen-x", "Unqualified", "newsletter", "cpc"),
        (4, "a1", "junk", None, None, "qualified", "gupshup", None),
        (5, "zz", "2024-01-12", None, "acme", "Open", "whtsapp", None),
    ], LEAD_SCHEMA)

    def line(number, model, amount, date, created, utm, brand):
        values = dict.fromkeys(INVOICE_COLUMNS)
        values.update(Invoice_number=number, Invoice_model_number=model, Invoice_billing_amount=amount,
                      Date_of_invoice=date, created=created, Final_UTM_Campaign=utm, Invoice_brand_name=brand,
                      marketing_source="gupshup")
        return tuple(values[c] for c in INVOICE_COLUMNS)

    invoices = spark.createDataFrame([
        line("1", "23", "600", "2024-01-16", "2024-01-11", "A1", "Acme"),
        line("12", "3", "300", "16-01-2024", "2024-01-15", "a1", "acme"),
        line("7", None, "900", "2024-02-20", "2024-01-11", "a1", None),
    ], INVOICE_SCHEMA)
    t = dt.datetime
    messages = spark.createDataFrame([
        (1, "a1", "r1", "WhatsApp", "tpl", "read", t(2024, 3, 3, 0, 10), None, t(2024, 3, 3, 0, 15), t(2024, 3, 3, 1)),
        (2, "a1", "r2", "WhatsApp", "tpl", "sent", t(2024, 3, 3, 0, 20), None, None, t(2024, 3, 3, 1)),
        (3, "a1", "r3", "WhatsApp", "tpl", "sent", t(2024, 3, 3, 0, 30), None, None, t(2024, 3, 3, 1)),
        (4, "a1", "r4", "WhatsApp", "tpl", "sent", t(2024, 3, 3, 12, 0), None, None, t(2024, 3, 3, 13)),
    ], MESSAGE_SCHEMA)
    return clean_sends(sends), clean_leads(leads), clean_invoices(invoices), messages


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_performance(feeds):
    s, l, i, _ = feeds
    got = rows(C.campaign_performance(s, l, i), "Master_Campaign_Name", "Lead", "Sale", "Revenue", "Cost", "ROAS")
    assert got == sorted([("Alpha", 4, 1, 1800.0, 300.0, 6.0), ("Beta", 0, 0, 0.0, None, None)], key=repr)


def test_aging_and_control_totals(feeds):
    s, l, i, _ = feeds
    aging = C.campaign_aging(s, l, i)
    assert rows(aging, "Master_Campaign_Name", "Aging_Bucket", "Lead", "Sale", "Revenue") == sorted([
        ("Alpha", "D0-D1", 1, 0, 0.0), ("Alpha", "D2-D7", 1, 2, 900.0), ("Alpha", "D16-D30", 1, 0, 0.0),
        ("Alpha", "D31-D45", 0, 1, 900.0), ("Alpha", "D90+", 1, 0, 0.0), ("Beta", "D90+", 0, 0, 0.0)], key=repr)
    assert tuple(C.control_totals(aging).first()) == (4, 3, 1800.0)


def test_brand_mix(feeds):
    s, l, i, _ = feeds
    got = rows(C.campaign_brand_mix(s, l, i), "Master_Campaign_Name", "Brand_Name", "Total_Lead", "Total_Sale", "Revenue")
    assert got == sorted([("Alpha", "Acme", 2, 2, 900.0), ("Alpha", "Zen-X", 1, 0, 0.0), ("Alpha", None, 1, 0, 0.0),
                          ("Alpha", None, 0, 1, 900.0), ("Beta", None, None, None, None)], key=repr)


def test_conversion_curve(feeds):
    s, l, i, _ = feeds
    got = [tuple(r) for r in C.conversion_curve(s, l, i).collect()]
    assert [r[:4] for r in got] == [("Alpha", 1, 2, 2), ("Alpha", 5, 2, 4), ("Alpha", 18, 1, 5),
                                    ("Alpha", 36, 1, 6), ("Alpha", 40, 1, 7)]
    assert got[-1][4] == pytest.approx(7 / 3)


def test_scorecard(feeds):
    s, l, i, _ = feeds
    card = C.campaign_scorecard(C.campaign_performance(s, l, i), s, i)
    assert card.count() == 20
    alpha = {r.Metric: (r.Current_Value, r.Rolling_Value, r.Total_Value)
             for r in card.where(F.col("Master_Campaign_Name") == "Alpha").collect()}
    assert alpha["Sale"] == (2.0, 1.0, 3.0)
    assert alpha["ROAS"] == (3.0, 3.0, 6.0)
    assert alpha["AOV"] == (450.0, 900.0, 600.0)
    assert alpha["CPL"] == (75.0, None, 75.0)
    assert alpha["CPS"] == (150.0, None, 150.0)


def test_campaign_funnel(feeds):
    s, l, i, _ = feeds
    funnel = C.campaign_funnel(C.campaign_performance(s, l, i))
    values = {}
    for r in funnel.orderBy("Stage_Order").collect():
        values.setdefault(r.Master_Campaign_Name, []).append(r.Value)
    assert values == {"Alpha": [200, 170, 90, 20, 4, 1], "Beta": [50, 50, 20, 5, 0, 0]}


def test_send_time_read_rate_order(feeds):
    *_, messages = feeds
    got = [tuple(r) for r in MS.send_time_read_rate(messages).collect()]
    assert got == [("Sunday", 1, 12, "12 PM", "Afternoon", 3, 1, 0, 0.0),
                   ("Sunday", 1, 0, "12 AM", "Late Night", 6, 3, 1, 33.33)]


def test_invoice_mapping_repeats_lines_per_send(feeds):
    s, _, i, _ = feeds
    assert C.invoice_campaign_mapping(i, s).count() == 6
