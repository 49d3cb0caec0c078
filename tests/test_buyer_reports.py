"""Touch attribution, contact fatigue, status history and the conversion model; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagfunnel import jobs
from tagfunnel.plans import conversion as CV
from tagfunnel.plans.messages import contact_fatigue_curve
from tagfunnel.sources.feeds import MESSAGE_SCHEMA

LEAD_ROW = "Lead_Id long, Lead_Phone string, Lead_Email string, Final_UTM_Campaign string, Lead_Created_At string"
LINE_ROW = "Lead_Number string, Date_of_invoice string, Invoice_billing_amount string"


def _shared_line_by_line(persons, leads, lines):
    touches = defaultdict(set)
    for lead, _, _, tag, day in leads:
        if tag is not None and day is not None:
            touches[persons[lead]].add((tag.strip().lower(), day))
    out = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for number, day, amount in lines:
        if amount == "n/a":
            continue
        buyer = persons.get(int(number)) if number and number.strip() == str(int(number)) else None
        mine = [t for t in touches[buyer] if day is not None and t[1] <= day] if buyer is not None else []
        for key in {k for k, _ in mine} or {None}:
            out[key][0] += 1
        days = [d for _, d in mine]
        for place, chosen in enumerate(([t for t in mine if t[1] == min(days)], [t for t in mine if t[1] == max(days)],
                                        mine) if mine else [[(None, None)]] * 3, 1):
            for key, _ in chosen:
                out[key][place] += float(amount) / len(chosen)
    return out


def test_fatigue_counts_seven_days_to_the_microsecond(spark):
    start = dt.datetime(2024, 3, 1, 23, 59)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    sent = [(1, "r", start), (2, "r", start), (3, "r", start + week), (4, "r", start + week + tick), (5, "s", start),
            (6, None, start), (3, "r", start + week)]
    rows = [(i, "t", who, "c", "p", "x", at, None, at if i == 3 else None, at) for i, who, at in sent]
    got = {tuple(r) for r in contact_fatigue_curve(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert got == {(0, 3, 0, 0.0), (2, 1, 1, 1.0), (1, 1, 0, 0.0)}


def test_conversion_chances_are_close_to_outcomes(spark, data_root):
    folder, cut_off = f"{data_root}/sf0.1", dt.date(2024, 6, 1)
    scored = jobs.lead_conversion_score(spark, folder).collect()
    feeds = jobs.Feeds(spark, folder)
    known = CV.lead_outcomes(feeds.leads, feeds.invoices).where(F.date_add("start_date", 90) <= F.lit(cut_off))
    share = known.agg(F.avg(F.col("converted").cast("double"))).first()[0]

    def loss(chances):
        return -sum(math.log(p if r.converted else 1 - p) for p, r in zip(chances, scored)) / len(scored)

    assert len(scored) > 1000 and max(Counter(r.Lead_Id for r in scored).values()) == 1
    assert all(r.start_date >= cut_off and 0 < r.probability < 1 for r in scored)
    assert loss([r.probability for r in scored]) <= 1.05 * loss([share] * len(scored))


def test_conversion_model_without_known_outcomes(spark, data_root):
    feeds = jobs.Feeds(spark, f"{data_root}/sf0.001")
    model = CV.learn_conversion(feeds.leads, feeds.invoices, dt.date(1990, 1, 1))
    chances = CV.lead_conversion_score(model, feeds.leads, feeds.invoices, dt.date(1990, 1, 1))
    assert chances.where("probability > 0 AND probability < 1").count() == chances.count() > 0
