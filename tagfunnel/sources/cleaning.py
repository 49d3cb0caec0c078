"""Cleaning of the raw feeds into typed, keyed tables.

Each cleaner is a narrow projection (no shuffle): it keeps every input row,
repeated rows included, and adds the campaign key and typed columns that the
reports read.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfunnel.functions import (
    conversion_period,
    normalize_key,
    parse_mixed_date,
    parse_plain_number,
    parse_strict_day,
)

# Columns of the cleaned invoice table, in order.
INVOICE_CLEAN_COLUMNS = (
    "lead_first_name", "close_date", "lead_phone", "lead_email", "city_name",
    "marketing_source", "marketing_campaign", "marketing_medium", "lead_os_name",
    "created", "Lead_Statuses", "Lead_Sub_Statuses", "Invoice_costomer_number",
    "Invoice_number", "Invoice_billing_amount", "Invoice_type", "Invoice_brand_name",
    "Invoice_Date", "Invoice_model_number", "Brands__brand_name", "Lead_Brand__brand_name",
    "utm_key", "conversion_type_new",
)


def _as_day(df: DataFrame, name: str, what: str):
    """Strict day of a column that may already be typed as a date or timestamp."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_strict_day(F.col(name).cast("string"), what)


def clean_sends(raw: DataFrame) -> DataFrame:
    """Cleaned sends: all input columns plus ``utm_key``, ``Sent_Date_clean`` and ``Cost``.

    ``Sent_Date_clean`` is strict: a non-null value that is not a valid
    ``yyyy-MM-dd`` day fails the job. ``Cost`` is ``Spend`` when it is a plain
    number, else NULL.
    """
    return raw.withColumns({
        "utm_key": normalize_key(F.col("UTM_Campaign_Name")),
        "Sent_Date_clean": _as_day(raw, "Sent_Date", "Sent_Date"),
        "Cost": parse_plain_number(F.col("Spend")),
    })


def clean_leads(raw: DataFrame) -> DataFrame:
    """Cleaned leads: all input columns plus ``utm_key``, ``Lead_Date`` and ``Invoice_Date_clean``.

    Both dates follow the mixed-format rule of :func:`parse_mixed_date`, applied
    to ``Lead_Created_At`` and ``Close_Date``.
    """
    return raw.withColumns({
        "utm_key": normalize_key(F.col("Final_UTM_Campaign")),
        "Lead_Date": parse_mixed_date(F.col("Lead_Created_At")),
        "Invoice_Date_clean": parse_mixed_date(F.col("Close_Date")),
    })


def clean_invoices(raw: DataFrame) -> DataFrame:
    """Cleaned invoice lines: 23 columns, typed amount and invoice date, period label.

    ``created`` stays text but must be NULL or a valid ``yyyy-MM-dd`` day, else
    the job fails. ``conversion_type_new`` is ``Current`` when ``created`` and
    the invoice date fall in one calendar month, else ``Rolling`` (also when
    either is NULL).
    """
    created_day = parse_strict_day(F.col("created"), "created")
    invoice_date = parse_mixed_date(F.col("Date_of_invoice"))
    derived = {
        "created": F.when(created_day.isNotNull() | F.col("created").isNull(), F.col("created")),
        "Invoice_billing_amount": parse_plain_number(F.col("Invoice_billing_amount")),
        "Invoice_Date": invoice_date,
        "utm_key": normalize_key(F.col("Final_UTM_Campaign")),
        "conversion_type_new": conversion_period(invoice_date, created_day, "lead_month"),
    }
    return raw.select([
        derived[c].alias(c) if c in derived else F.col(c) for c in INVOICE_CLEAN_COLUMNS
    ])


# Columns of the cleaned feeds that the reports read; free-text and contact columns are left out.
SEND_REPORT_COLUMNS = (
    "Month", "Business", "Channel", "Master_Campaign_Name", "Brand_Name", "UTM_Campaign_Name", "Sent_Date",
    "Sent", "Delivered", "Open_Count", "Click_Count", "Spend", "utm_key", "Sent_Date_clean", "Cost",
)
LEAD_REPORT_COLUMNS = (
    "Lead_Id", "Final_UTM_Campaign", "Lead_Created_At", "Close_Date", "Lead_Brand", "Lead_Status",
    "Marketing_Source", "Marketing_Medium", "Updated_At", "utm_key", "Lead_Date", "Invoice_Date_clean",
)
INVOICE_REPORT_COLUMNS = (
    "marketing_source", "marketing_medium", "created", "Invoice_number", "Invoice_billing_amount",
    "Invoice_brand_name", "Invoice_Date", "Invoice_model_number", "utm_key", "conversion_type_new",
)


class Cleaned:
    """Cleaned sends, leads and invoices derived lazily from raw feeds."""

    def __init__(self, sends: DataFrame, leads: DataFrame, invoices: DataFrame):
        self.sends = sends
        self.leads = leads
        self.invoices = invoices

    @classmethod
    def from_feeds(cls, feeds) -> "Cleaned":
        return cls(clean_sends(feeds.sends), clean_leads(feeds.leads), clean_invoices(feeds.invoices))


class ReportInputs:
    """The cleaned columns that the reports read; a feed is read only when a report asks for it."""

    def __init__(self, feeds):
        self._feeds = feeds

    @functools.cached_property
    def sends(self) -> DataFrame:
        return clean_sends(self._feeds.sends).select(*SEND_REPORT_COLUMNS)

    @functools.cached_property
    def leads(self) -> DataFrame:
        return clean_leads(self._feeds.leads).select(*LEAD_REPORT_COLUMNS)

    @functools.cached_property
    def invoices(self) -> DataFrame:
        return clean_invoices(self._feeds.invoices).select(*INVOICE_REPORT_COLUMNS)
