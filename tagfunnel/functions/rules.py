"""Business rules of the reports: channels, aging buckets, periods, calendar.

The rule tables are plain data (lists of tuples) so that a team can change a
threshold or a label without touching the operators that apply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagfunnel.functions.text import strip_space

# Source and medium values that mean e-mail.
EMAIL_VALUES = ("email", "emailer", "newsletter")

# Send-sheet channel labels: substring of the lower-cased label -> channel, first match wins.
SEND_CHANNEL_RULES: Sequence[tuple[tuple[str, ...], str]] = (
    (("gupshup", "whatsapp"), "WhatsApp"),
    (("email",), "Email"),
    (("rcs",), "RCS"),
    (("push",), "Push Notification"),
)

# Campaign aging scheme: (lowest lag in days, highest lag, label, order).
# A lag below the first edge is 'Pre-Campaign' (0); beyond the last, or NULL, 'D90+' (9).
CAMPAIGN_AGING = (
    (0, 1, "D0-D1", 1),
    (2, 7, "D2-D7", 2),
    (8, 15, "D8-D15", 3),
    (16, 30, "D16-D30", 4),
    (31, 45, "D31-D45", 5),
    (46, 60, "D46-D60", 6),
    (61, 75, "D61-D75", 7),
    (76, 90, "D76-D90", 8),
)

# Monthly aging scheme: lags after the key's first send in the event's own month.
# Unmatched or negative is 'Old Campaign' (0); above 30 days 'D30+' (5).
MONTHLY_AGING = (
    (0, 1, "D0-D1", 1),
    (2, 7, "D2-D7", 2),
    (8, 15, "D8-D15", 3),
    (16, 30, "D16-D30", 4),
)

# Parts of the day by hour of sending: (first hour, last hour, label, order); else 'Late Night' (6).
DAY_PARTS = (
    (4, 7, "Early Morning", 1),
    (8, 11, "Morning", 2),
    (12, 15, "Afternoon", 3),
    (16, 19, "Evening", 4),
    (20, 23, "Night", 5),
)


def crm_channel(source: Column, medium: Column) -> Column:
    """Reporting channel of a lead or invoice from its marketing source and medium.

    ``s`` and ``m`` are trimmed and lower-cased; the first true rule wins:

    1. ``s`` is ``gupshup``: WhatsApp.
    2. ``s`` is ``whatsapp`` or ``whtsapp`` and not (``s`` and ``m`` both
       ``whatsapp``): WhatsApp. With SQL's three-valued logic a NULL medium makes
       the test unknown for ``whatsapp``, which then gets no channel, while
       ``whtsapp`` with a NULL medium passes.
    3. ``s`` or ``m`` is ``email``, ``emailer`` or ``newsletter``: Email.
    4. ``s`` or ``m`` contains ``rcs``: RCS.
    5. ``s`` contains ``push``: Push Notification.

    Anything else is NULL.
    """
    s = F.lower(strip_space(source))
    m = F.lower(strip_space(medium))
    return (
        F.when(s == "gupshup", "WhatsApp")
        .when(
            s.isin("whatsapp", "whtsapp") & ~((s == "whatsapp") & (m == "whatsapp")),
            "WhatsApp",
        )
        .when(s.isin(*EMAIL_VALUES) | m.isin(*EMAIL_VALUES), "Email")
        .when(s.contains("rcs") | m.contains("rcs"), "RCS")
        .when(s.contains("push"), "Push Notification")
    )


def send_channel(channel: Column) -> Column:
    """Reporting channel of a raw send-sheet label by substring, first match wins."""
    label = F.lower(channel)
    rule = None
    for needles, name in SEND_CHANNEL_RULES:
        cond = None
        for n in needles:
            cond = label.contains(n) if cond is None else cond | label.contains(n)
        rule = F.when(cond, name) if rule is None else rule.when(cond, name)
    return rule


def _bucket(lag: Column, edges, below: tuple[str, int], beyond: tuple[str, int],
            null: tuple[str, int]) -> tuple[Column, Column]:
    label = F.when(lag.isNull(), null[0]).when(lag < edges[0][0], below[0])
    order = F.when(lag.isNull(), null[1]).when(lag < edges[0][0], below[1])
    for lo, hi, name, rank in edges:
        label = label.when(lag.between(lo, hi), name)
        order = order.when(lag.between(lo, hi), rank)
    return label.otherwise(beyond[0]), order.otherwise(beyond[1]).cast("int")


def campaign_aging_bucket(lag: Column) -> tuple[Column, Column]:
    """(label, order) of a lag since a campaign's first send, ten buckets.

    Negative is Pre-Campaign (0); a NULL lag lands in D90+ (9).
    """
    return _bucket(lag, CAMPAIGN_AGING, ("Pre-Campaign", 0), ("D90+", 9), ("D90+", 9))


def monthly_aging_bucket(lag: Column) -> tuple[Column, Column]:
    """(label, order) of a same-month lag, six buckets; NULL or negative is Old Campaign."""
    return _bucket(lag, MONTHLY_AGING, ("Old Campaign", 0), ("D30+", 5), ("Old Campaign", 0))


def aging_bucket(event_date: Column, sent_date: Column, scheme: str = "campaign") -> tuple[Column, Column]:
    """(label, order) of the day lag from ``sent_date`` to ``event_date`` under the campaign or monthly scheme."""
    lag = F.datediff(event_date, sent_date)
    if scheme == "campaign":
        return campaign_aging_bucket(lag)
    if scheme == "monthly":
        return monthly_aging_bucket(lag)
    raise ValueError(f"unknown aging scheme {scheme!r}")


def conversion_period(event_date: Column, anchor_date: Column, rule: str) -> Column:
    """``Current`` or ``Rolling`` label of an event against an anchor date, under one of three rules.

    - ``lead_month`` (anchor: the lead's creation day): Current when both fall
      in one calendar month, else Rolling, also when either is NULL.
    - ``month_end`` (anchor: the key's first send): Current up to the last day
      of the anchor's month, Rolling after it, NULL when either is NULL.
    - ``send_month`` (anchor: a send day): Current in the send month, Rolling
      in a later month, NULL for an earlier month or a missing date.
    """
    if rule == "lead_month":
        same = month_start(event_date) == month_start(anchor_date)
        return F.when(same, F.lit("Current")).otherwise(F.lit("Rolling"))
    if rule == "month_end":
        end = F.last_day(anchor_date)
        return F.when(event_date <= end, F.lit("Current")).when(event_date > end, F.lit("Rolling"))
    if rule == "send_month":
        ev, anchor = month_start(event_date), month_start(anchor_date)
        return F.when(ev == anchor, F.lit("Current")).when(ev > anchor, F.lit("Rolling"))
    raise ValueError(f"unknown period rule {rule!r}")


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(date, "MM")


def month_label(date: Column) -> Column:
    """Short month label such as ``Mar'24``."""
    return F.date_format(date, "MMM''yy")


def calendar_month(date: Column) -> tuple[Column, Column]:
    """(first day of the month, label like ``Mar'24``) of a date."""
    first = month_start(date)
    return first, month_label(first)


def months_from(as_of: Column, n: int = 3) -> Column:
    """First day of the month ``n`` months before ``as_of``."""
    return F.trunc(F.add_months(as_of, -n), "MM")


def hour_label(hour: Column) -> Column:
    """Twelve-hour label: ``12 AM``, ``1 AM`` ... ``11 AM``, ``12 PM``, ``1 PM`` ... ``11 PM``."""
    twelve = F.when((hour % 12) == 0, F.lit(12)).otherwise(hour % 12).cast("string")
    return F.when(hour.isNotNull(), F.concat(twelve, F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM"))))


def day_part(hour: Column) -> tuple[Column, Column]:
    """(Time_Bucket, Time_Order) of an hour; hours 0-3 and NULL are Late Night (6)."""
    label = None
    order = None
    for lo, hi, name, rank in DAY_PARTS:
        cond = hour.between(lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, rank) if order is None else order.when(cond, rank)
    return label.otherwise("Late Night"), order.otherwise(6).cast("int")
