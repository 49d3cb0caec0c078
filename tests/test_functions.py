"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagfunnel.functions import (
    campaign_aging_bucket,
    crm_channel,
    day_part,
    hour_label,
    monthly_aging_bucket,
    normalize_brand,
    normalize_key,
    parse_mixed_date,
    parse_plain_number,
    percent_half_up,
    sale_key,
    bare_sale_key,
    send_channel,
)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_key_trims_all_white_space_and_lower_cases(spark):
    raw = ["  Cmp_A ", "\tCMP_a\t", "cmp_a", "   ", "", None, " Ünï Code　", "in ner"]
    got = [r[0] for r in _one_col(spark, raw).select(normalize_key(F.col("x"))).collect()]
    assert got == ["cmp_a", "cmp_a", "cmp_a", "", "", None, "ünï code", "in ner"]


def test_normalize_key_is_idempotent(spark):
    df = _one_col(spark, [" A\t", "b ", None]).select(normalize_key(F.col("x")).alias("k"))
    again = df.select(normalize_key(F.col("k"))).collect()
    assert [r[0] for r in again] == [r[0] for r in df.collect()]


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05", dt.date(2024, 3, 5)), ("05-03-2024", dt.date(2024, 3, 5)), ("5-3-2024", dt.date(2024, 3, 5)),
    ("2024-03-05 10:22:31", dt.date(2024, 3, 5)), ("2024-03-05T10:22:31", dt.date(2024, 3, 5)),
    (" 2024-03-05 ", dt.date(2024, 3, 5)), ("2024-3-5", dt.date(2024, 3, 5)),
    ("31-02-2024", None), ("05-03-24", None), ("05-03-2024 10:00", None), ("2024", None),
    ("10:30:00", None), ("", None), ("N/A", None), ("TBD", None), ("0", None), ("2024/03/05", None),
    ("2024-02-30", None), ("2024-03-05 25:00:00", None), (None, None),
])
def test_parse_mixed_date(spark, text, expected):
    got = _one_col(spark, [text]).select(parse_mixed_date(F.col("x"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    (" 12 ", 12.0), ("1e3", 1000.0), ("1.2e+03", 1200.0), ("1250.50", 1250.5), ("-56286", -56286.0),
    ("1,200", None), ("12d", None), ("1_000", None), ("NaN", None), ("n/a", None), ("", None), (None, None),
])
def test_parse_plain_number(spark, text, expected):
    assert _one_col(spark, [text]).select(parse_plain_number(F.col("x"))).first()[0] == expected


# Source, medium and the expected reporting channel, in rule order.
CHANNEL_CASES = [
    (" Gupshup ", None, "WhatsApp"), ("whatsapp", "cpc", "WhatsApp"), ("whatsapp", "whatsapp", None),
    ("whatsapp", None, None), ("whtsapp", None, "WhatsApp"), ("web-whatsapp", "email", "Email"),
    ("Newsletter", None, "Email"), ("partner", "rcs_promo", "RCS"), ("app_push", None, "Push Notification"),
    ("organic", "push", None), (None, "emailer", "Email"), (None, None, None),
]


def test_crm_channel_rules(spark):
    df = spark.createDataFrame(CHANNEL_CASES, "s string, m string, want string")
    for row in df.select(crm_channel(F.col("s"), F.col("m")).alias("got"), "want").collect():
        assert row.got == row.want


def test_send_channel_rules(spark):
    cases = [("WhatsApp", "WhatsApp"), ("Gupshup", "WhatsApp"), ("Emailer", "Email"),
             ("Email Newsletter", "Email"), ("RCS", "RCS"), ("App Push", "Push Notification"),
             ("Push", "Push Notification"), ("SMS", None), ("Bulk SMS", None), (None, None)]
    df = spark.createDataFrame(cases, "c string, want string")
    assert all(r.got == r.want for r in df.select(send_channel(F.col("c")).alias("got"), "want").collect())


def test_campaign_aging_bucket_edges(spark):
    lags = [None, -1, 0, 1, 2, 7, 8, 15, 16, 30, 31, 45, 46, 60, 61, 75, 76, 90, 91]
    want = [("D90+", 9), ("Pre-Campaign", 0), ("D0-D1", 1), ("D0-D1", 1), ("D2-D7", 2), ("D2-D7", 2),
            ("D8-D15", 3), ("D8-D15", 3), ("D16-D30", 4), ("D16-D30", 4), ("D31-D45", 5), ("D31-D45", 5),
            ("D46-D60", 6), ("D46-D60", 6), ("D61-D75", 7), ("D61-D75", 7), ("D76-D90", 8), ("D76-D90", 8),
            ("D90+", 9)]
    label, order = campaign_aging_bucket(F.col("x"))
    got = [tuple(r) for r in _one_col(spark, lags, "int").select(label, order).collect()]
    assert got == want


def test_monthly_aging_bucket_edges(spark):
    label, order = monthly_aging_bucket(F.col("x"))
    got = [tuple(r) for r in _one_col(spark, [None, -3, 0, 2, 8, 16, 30, 31], "int").select(label, order).collect()]
    assert got == [("Old Campaign", 0), ("Old Campaign", 0), ("D0-D1", 1), ("D2-D7", 2), ("D8-D15", 3),
                   ("D16-D30", 4), ("D16-D30", 4), ("D30+", 5)]


def test_day_parts_and_hour_labels(spark):
    hours = [0, 3, 4, 11, 12, 13, 23, None]
    bucket, order = day_part(F.col("x"))
    got = [tuple(r) for r in _one_col(spark, hours, "int").select(hour_label(F.col("x")), bucket, order).collect()]
    assert got == [("12 AM", "Late Night", 6), ("3 AM", "Late Night", 6), ("4 AM", "Early Morning", 1),
                   ("11 AM", "Morning", 2), ("12 PM", "Afternoon", 3), ("1 PM", "Afternoon", 3),
                   ("11 PM", "Night", 5), (None, "Late Night", 6)]


def test_brand_title_case(spark):
    raw = ["zen-x", " ZEN-X ", "qubit.io", "marlo & finch", "sølvtek", "it's", "nova  star", None, ""]
    got = [r[0] for r in _one_col(spark, raw).select(normalize_brand(F.col("x"))).collect()]
    assert got == ["Zen-X", "Zen-X", "Qubit.Io", "Marlo & Finch", "Sølvtek", "It's", "Nova  Star", None, ""]


def test_sale_keys_guarded_and_bare(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("7", None), (None, "4")], "i string, m string")
    got = [tuple(r) for r in df.select(sale_key(F.col("i"), F.col("m")), bare_sale_key(F.col("i"), F.col("m"))).collect()]
    assert got == [("1_23", "123"), ("12_3", "123"), ("7_NA", None), (None, None)]


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (1, 200000), (0, 5), (3, 0), (2, 3)], "p long, w long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("w"))).collect()]
    assert got == [33.33, 12.5, 0.0, 0.0, None, 66.67]
    assert df.select(percent_half_up(F.lit(1), F.lit(400))).first()[0] == 0.25
