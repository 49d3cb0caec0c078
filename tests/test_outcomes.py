"""Removal of contact data and purchases after a read; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from tagfunnel import jobs
from tagfunnel.plans.outcomes import read_to_sale_attribution
from tagfunnel.sources.feeds import INVOICE_SCHEMA, MESSAGE_SCHEMA

CUT_OFF = dt.date(2024, 8, 1)
OLD, NEW = dt.datetime(2024, 7, 31, 23, 59), dt.datetime(2024, 8, 1)
LEAD_ROW = ("Lead_Id long, Lead_Name string, Lead_Phone string, Lead_Email string, City string, Remarks string, "
            "Lead_Status string, Updated_At timestamp_ntz")


def _line(number, day, invoice="i", amount="10"):
    known = {"Lead_Number": number, "Date_of_invoice": day, "lead_first_name": "Ada", "lead_email": "e", "lead_phone": "1",
             "city_name": "Ulm", "Invoice_number": invoice, "Invoice_billing_amount": amount, "Invoice_type": "Sale"}
    return tuple(known.get(c) for c in INVOICE_SCHEMA.names)


def _leads(spark):
    rows = [(1, "555", OLD), (2, "555", NEW),      # one person, seen recently as lead 2
            (3, "777", OLD), (3, "777", OLD),      # inactive, exported twice
            (4, "888", OLD),                       # bought recently
            (5, "999", OLD), (6, " 999 ", OLD)]    # one inactive person with an old purchase
    return spark.createDataFrame([(i, "Ada", phone, None, "Ulm", "note", "Open", at) for i, phone, at in rows], LEAD_ROW)


def test_contact_removal_keeps_every_row_and_other_column(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw, kept = spark.read.parquet(f"{folder}/crm_leads.parquet"), jobs.personal_data_expiry(spark, folder)
    assert kept.schema.simpleString() == raw.schema.simpleString()
    contacts = ("Lead_Name", "Lead_Phone", "Lead_Email", "City", "Remarks")
    assert kept.drop(*contacts).exceptAll(raw.drop(*contacts)).isEmpty() and kept.count() == raw.count()
    assert 0 < kept.where("Lead_Name IS NOT NULL").count() < raw.where("Lead_Name IS NOT NULL").count()


def test_lines_are_credited_to_the_last_read(spark):
    def message(number, tag, recipient, read):
        return number, tag, recipient, "WhatsApp", "t", "read", dt.datetime(2024, 1, 1), None, read, dt.datetime(2024, 3, 1)

    noon = dt.datetime(2024, 1, 5, 12)
    messages = spark.createDataFrame([
        message(1, "A", "x", dt.datetime(2024, 1, 2)), message(3, "b", "x", noon), message(2, " C", "y", noon),
        message(4, None, "y", dt.datetime(2024, 1, 9)), message(5, "d", "z", None)], MESSAGE_SCHEMA)
    links = spark.createDataFrame([(7, "x"), (7, "y"), (7, "x"), (7, None), (8, "z")], "Lead_Id long, Recipient string")
    lines = spark.createDataFrame([
        _line("7", "2024-01-01"), _line("7", "2024-01-04", "i1"), _line("7", "2024-01-04", "i1"),
        _line(" 7 ", "2024-01-05", "i2", "n/a"), _line("7", "2024-02-01", None), _line("8", "2024-02-01", "i3"),
        _line("7", None, "i4")], INVOICE_SCHEMA)
    got = {tuple(r) for r in read_to_sale_attribution(messages, links, lines).collect()}
    assert got == {("a", True, 2, 1, 20.0), ("c", True, 1, 1, 0.0), (None, True, 1, 0, 10.0), (None, False, 3, 3, 30.0)}
