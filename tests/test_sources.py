"""Feed readers and cleaning: sheet ranges, positional binding, strict days, stored tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tagfunnel.sources.cleaning import INVOICE_CLEAN_COLUMNS, clean_invoices, clean_sends
from tagfunnel.sources.feeds import INVOICE_COLUMNS, read_invoices, read_sends
from tagfunnel.sources.store import TableStore


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_invoice_export_binds_by_position_whatever_the_header(spark, scratch_dir):
    path = f"{scratch_dir}/inv-{uuid.uuid4().hex[:6]}.csv"
    header = [f"col{i}" for i in range(28)] + ["extra"]
    row = [None] * 29
    row[INVOICE_COLUMNS.index("Invoice_number")] = "77"
    row[INVOICE_COLUMNS.index("Invoice_billing_amount")] = " 12 "
    row[INVOICE_COLUMNS.index("Date_of_invoice")] = "5-3-2024"
    row[INVOICE_COLUMNS.index("Final_UTM_Campaign")] = " Tag_X"
    row[INVOICE_COLUMNS.index("created")] = "2024-03-01"
    _write_csv(path, header, [row])
    raw = read_invoices(spark, path)
    assert raw.columns == list(INVOICE_COLUMNS)
    clean = clean_invoices(raw)
    assert clean.columns == list(INVOICE_CLEAN_COLUMNS)
    r = clean.first()
    assert (r.Invoice_number, r.Invoice_billing_amount, str(r.Invoice_Date), r.utm_key, r.conversion_type_new) == \
        ("77", 12.0, "2024-03-05", "tag_x", "Current")


def test_sheet_export_keeps_its_first_sixteen_columns(spark, scratch_dir):
    path = f"{scratch_dir}/sends-{uuid.uuid4().hex[:6]}.csv"
    header = ["Month", "Business", "Channel", "Master_Campaign_Name", "Brand_Name", "UTM_Campaign_Name",
              "Template_Id", "Audience", "Sent_Date", "Sent", "Delivered", "Open_Count", "Click_Count", "Spend",
              "Sender", "Notes", "Scratch1", "Scratch2"]
    _write_csv(path, header, [["2024-03", "Retail", "RCS", "M", "B", " A ", "t", "a", "2024-03-02", 10, 9, 5, 1,
                               "1.2e+03", "s", "n", "x", "y"]])
    sends = clean_sends(read_sends(spark, path))
    assert sends.columns[:16] == header[:16] and "Scratch1" not in sends.columns
    r = sends.first()
    assert (r.utm_key, str(r.Sent_Date_clean), r.Cost) == ("a", "2024-03-02", 1200.0)


@pytest.mark.parametrize("bad", ["2024-13-01", "05-03-2024", "2024-3-5", "2024-03-05 10:00"])
def test_malformed_send_day_fails_the_job(spark, bad):
    df = spark.createDataFrame([("a", bad, "1")], "UTM_Campaign_Name string, Sent_Date string, Spend string")
    with pytest.raises(Exception):
        clean_sends(df).collect()


def test_malformed_created_fails_the_job(spark):
    values = dict.fromkeys(INVOICE_COLUMNS)
    values.update(created="2024/03/01", Invoice_number="1")
    df = spark.createDataFrame([tuple(values[c] for c in INVOICE_COLUMNS)],
                               ", ".join(f"{c} string" for c in INVOICE_COLUMNS))
    with pytest.raises(Exception):
        clean_invoices(df).collect()


def test_store_replaces_atomically_and_keeps_history(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store-{uuid.uuid4().hex[:6]}")
    first = store.replace("t", spark.range(3))
    assert first.count() == 3
    second = store.replace("t", spark.range(5).withColumn("x", F.lit(1)))
    assert second.count() == 5 and store.read("t").count() == 5
    versions = [d for d in os.listdir(f"{store.root}/t") if d.startswith("v-")]
    assert len(versions) == 2
