"""Message-log reports: when messages get read, by slot, channel and campaign.

All grouping is on the JVM with built-in functions. Timestamps are wall-clock
values without zone (``timestamp_ntz``), so weekday and hour are taken as
stored. Counts include repeated log rows unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfunnel.functions import (
    day_part,
    hour_label,
    normalize_key,
    percent_half_up,
)
from tagfunnel.operators.ranking import first_per_key, lower_median

# English weekday names, Sunday first, matching dayofweek numbers 1-7.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

MESSAGE_COLUMNS = ("message_id", "UTM_Campaign_Name", "Recipient", "Channel", "Template_Name",
                   "Status", "SENT", "DELIVERED", "READ", "Logged_At")


def weekday_name(day_number: Column) -> Column:
    """English weekday name of a day number, 1 for Sunday to 7 for Saturday."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), day_number)


def _slots(messages: DataFrame) -> DataFrame:
    return messages.withColumns({
        "Day_Number": F.dayofweek(F.col("SENT")).cast("int"),
        "Hour": F.hour(F.col("SENT")).cast("int"),
    })


def send_time_read_rate(messages: DataFrame) -> DataFrame:
    """Messages sent and read, and the read share, by weekday and hour of sending.

    Sorted by day number, day part and hour, so hours 0-3 come last each day.
    ``Read_Percent`` is 100 * read / sent rounded half up to 2 places.
    """
    counts = _slots(messages).groupBy("Day_Number", "Hour").agg(
        F.count(F.lit(1)).alias("Sent_Count"), F.count("READ").alias("Read_Count"))
    bucket, order = day_part(F.col("Hour"))
    return counts.select(
        weekday_name(F.col("Day_Number")).alias("Day"), "Day_Number", "Hour",
        hour_label(F.col("Hour")).alias("Hour_Label"), bucket.alias("Time_Bucket"),
        order.alias("Time_Order"), "Sent_Count", "Read_Count",
        percent_half_up(F.col("Read_Count"), F.col("Sent_Count")).alias("Read_Percent"),
    ).orderBy("Day_Number", "Time_Order", "Hour")


def read_rate_from_counts(counts: DataFrame) -> DataFrame:
    """Read-rate rows from (Day_Number, Hour, Sent_Count, Read_Count) tallies."""
    bucket, order = day_part(F.col("Hour"))
    return counts.select(
        weekday_name(F.col("Day_Number")).alias("Day"), F.col("Day_Number").cast("int").alias("Day_Number"),
        F.col("Hour").cast("int").alias("Hour"), hour_label(F.col("Hour")).alias("Hour_Label"),
        bucket.alias("Time_Bucket"), order.alias("Time_Order"),
        F.col("Sent_Count").cast("long").alias("Sent_Count"), F.col("Read_Count").cast("long").alias("Read_Count"),
        percent_half_up(F.col("Read_Count"), F.col("Sent_Count")).alias("Read_Percent"),
    )


def read_rate_by_channel_slot(messages: DataFrame) -> DataFrame:
    """Messages sent and read by raw channel, weekday and hour of sending."""
    counts = _slots(messages).groupBy("Channel", "Day_Number", "Hour").agg(
        F.count(F.lit(1)).alias("Sent_Count"), F.count("READ").alias("Read_Count"))
    return counts.withColumn("Read_Percent", percent_half_up(F.col("Read_Count"), F.col("Sent_Count")))


def read_rate_by_campaign(messages: DataFrame) -> DataFrame:
    """Per normalised campaign key: messages sent, delivered, read, read share and sending span."""
    return messages.groupBy(normalize_key(F.col("UTM_Campaign_Name")).alias("utm_key")).agg(
        F.count(F.lit(1)).alias("Sent_Count"), F.count("DELIVERED").alias("Delivered_Count"),
        F.count("READ").alias("Read_Count"), F.min("SENT").alias("first_sent"),
        F.max("SENT").alias("last_sent"),
    ).select("utm_key", "Sent_Count", "Delivered_Count", "Read_Count",
             percent_half_up(F.col("Read_Count"), F.col("Sent_Count")).alias("Read_Percent"),
             "first_sent", "last_sent")


def best_send_slot_per_campaign(messages: DataFrame, min_sent: int = 100) -> DataFrame:
    """Per campaign key, the weekday and hour with the highest read share among busy slots.

    Only slots with at least ``min_sent`` messages compete; ties go to more
    messages, then the earlier day, then the earlier hour. Picking the best is
    a ``max`` over a struct, an ordinary partial aggregate.
    """
    cells = _slots(messages).where(F.col("UTM_Campaign_Name").isNotNull()).groupBy(
        normalize_key(F.col("UTM_Campaign_Name")).alias("utm_key"), "Day_Number", "Hour"
    ).agg(F.count(F.lit(1)).alias("Sent_Count"), F.count("READ").alias("Read_Count"))
    cells = cells.where(F.col("Sent_Count") >= min_sent).withColumn(
        "read_share", F.col("Read_Count") / F.col("Sent_Count"))
    best = cells.groupBy("utm_key").agg(F.max(F.struct(
        F.col("read_share"), F.col("Sent_Count"), (-F.col("Day_Number")).alias("nd"),
        (-F.col("Hour")).alias("nh"), F.col("Read_Count"))).alias("b"))
    return best.select(
        "utm_key", (-F.col("b.nd")).cast("int").alias("Day_Number"), (-F.col("b.nh")).cast("int").alias("Hour"),
        F.col("b.Sent_Count").alias("Sent_Count"), F.col("b.Read_Count").alias("Read_Count"),
        F.col("b.read_share").alias("read_share"),
    )


def _read_delays(messages: DataFrame) -> DataFrame:
    """Rows with a read time and their read delay in microseconds (may be negative)."""
    return messages.where(F.col("READ").isNotNull()).withColumn(
        "__delay_us", F.timestamp_diff("MICROSECOND", F.col("SENT"), F.col("READ")))


def read_delay_by_hour(messages: DataFrame) -> DataFrame:
    """Read count, exact mean and exact lower median read delay in seconds, by hour of sending."""
    delays = _read_delays(messages).withColumn("Hour", F.hour(F.col("SENT")).cast("int"))
    stats = delays.groupBy("Hour").agg(
        F.count(F.lit(1)).alias("Read_Count"),
        (F.sum(F.col("__delay_us").cast("decimal(38,0)")) / F.count(F.lit(1))).alias("__mean_us"),
    )
    median = lower_median(delays, ["Hour"], "__delay_us", "__median_us")
    return stats.join(median, "Hour", "left").select(
        "Hour", "Read_Count",
        (F.col("__mean_us").cast("double") / 1e6).alias("mean_delay_s"),
        (F.col("__median_us").cast("double") / 1e6).alias("median_delay_s"),
    )


def approx_read_delay_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile read delay per raw channel.

    A mergeable quantile sketch per channel; with the default accuracy each
    quantile's rank is off by at most 1/10000 of the channel's reads.
    """
    delays = _read_delays(messages).withColumn("__delay_s", F.col("__delay_us") / 1e6)
    q = F.percentile_approx("__delay_s", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy("Channel").agg(F.count(F.lit(1)).alias("reads"), q.alias("q"))
    return agg.select("Channel", "reads", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                      F.col("q")[2].alias("p99_s"))


def approx_recipients_by_campaign(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalised campaign key: exact message count and estimated distinct recipients.

    A HyperLogLog++ sketch with 1% relative standard deviation; small sets are
    counted almost exactly.
    """
    return messages.groupBy(normalize_key(F.col("UTM_Campaign_Name")).alias("utm_key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("Recipient", rsd).cast("double").alias("recipients"),
    )


def dedup_order() -> list[Column]:
    """Order that picks the first logged copy of a message; NULLs last, code-point order."""
    return [F.col("Logged_At").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("SENT", "DELIVERED", "READ", "Status", "Template_Name",
                                            "Recipient", "UTM_Campaign_Name", "Channel")]


def message_dedup(messages: DataFrame) -> DataFrame:
    """One row per message id: the copy logged first, values unchanged. Idempotent."""
    return first_per_key(messages, ["message_id"], dedup_order()).select(*MESSAGE_COLUMNS)


def contact_fatigue_curve(messages: DataFrame) -> DataFrame:
    """Read share by how many other messages the recipient got in the 7 * 24 hours before.

    Each message counts once; those without a recipient are left out, and
    messages sent at the same instant do not count for each other.

    A message adds one to its recipient's running count after it was sent and
    takes it away again once seven days are over. The running count is built
    from a total per day and the changes inside the day, so that a recipient
    of very many messages spreads over tasks by day.
    """
    week = 7 * 24 * 3600 * 1_000_000
    sent = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("SENT"))
    instants = message_dedup(messages).where(F.col("Recipient").isNotNull()).groupBy("Recipient", sent.alias("at")) \
        .agg(F.count(F.lit(1)).alias("messages"), F.count("READ").alias("reads"))
    changes = instants.select("Recipient", F.inline(F.array(
        F.struct("at", F.col("messages").alias("change"), "messages", "reads"),
        F.struct((F.col("at") + week).alias("at"), (-F.col("messages")).alias("change"),
                 F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("reads"))))) \
        .withColumn("day", F.floor(F.col("at") / (24 * 3600 * 1_000_000)))
    earlier_days = Window.partitionBy("Recipient").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("Recipient", "day").agg(F.sum("change").alias("change")) \
        .select("Recipient", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    earlier_today = Window.partitionBy("Recipient", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = changes.withColumn("today", F.coalesce(F.sum("change").over(earlier_today), F.lit(0))) \
        .where("messages > 0").join(carried, ["Recipient", "day"])
    return counted.groupBy((F.col("carried") + F.col("today")).alias("recent_messages")) \
        .agg(F.sum("messages").alias("messages"), F.sum("reads").alias("reads")) \
        .withColumn("read_share", F.col("reads") / F.col("messages"))


def logged_messages(messages: DataFrame) -> DataFrame:
    """Distinct message ids per campaign key and day of sending: all, delivered and read.

    Grouping by (key, day, id) first lets the three distinct counts share one
    shuffle and spreads a hot key over all partitions.
    """
    per_msg = keyed_log(messages).groupBy("utm_key", "day", "message_id").agg(
        F.max(F.col("DELIVERED").isNotNull()).alias("__d"), F.max(F.col("READ").isNotNull()).alias("__r"))
    return per_msg.groupBy("utm_key", "day").agg(
        F.count("message_id").alias("logged"),
        F.count_if(F.col("message_id").isNotNull() & F.col("__d")).alias("delivered"),
        F.count_if(F.col("message_id").isNotNull() & F.col("__r")).alias("read"))


def keyed_log(messages: DataFrame) -> DataFrame:
    """Log rows that have a campaign tag and a send time, with ``utm_key`` and ``day``."""
    return messages.where(F.col("UTM_Campaign_Name").isNotNull() & F.col("SENT").isNotNull()).withColumns({
        "utm_key": normalize_key(F.col("UTM_Campaign_Name")), "day": F.to_date(F.col("SENT"))})


def compare_with_sheet(sends: DataFrame, logged: DataFrame) -> DataFrame:
    """Send rows and volume typed in the sheet next to :func:`logged_messages`, per campaign key and day."""
    sheet = sends.where(F.col("utm_key").isNotNull() & F.col("Sent_Date_clean").isNotNull()) \
        .groupBy("utm_key", F.col("Sent_Date_clean").alias("day")).agg(
            F.count(F.lit(1)).alias("sheet_rows"), F.sum("Sent").alias("sheet_sent"))
    out = sheet.join(logged, ["utm_key", "day"], "full")
    rows_present = F.col("sheet_rows").isNotNull()
    return out.select(
        "utm_key", "day", F.coalesce(F.col("sheet_rows"), F.lit(0)).alias("sheet_rows"),
        F.when(rows_present, F.col("sheet_sent")).otherwise(F.lit(0)).cast("long").alias("sheet_sent"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("logged", "delivered", "read")],
    )


def send_log_reconciliation(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Per campaign key and day: send rows and volume typed in the sheet against messages logged."""
    return compare_with_sheet(sends, logged_messages(messages))


__all__ = [
    "approx_read_delay_quantiles", "approx_recipients_by_campaign", "best_send_slot_per_campaign",
    "compare_with_sheet", "contact_fatigue_curve", "keyed_log", "logged_messages", "message_dedup", "read_delay_by_hour", "read_rate_by_campaign", "read_rate_by_channel_slot",
    "send_log_reconciliation", "send_time_read_rate",
]
