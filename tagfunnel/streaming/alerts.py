"""Alerts for campaigns whose messages are little read some time after the campaign went out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.functions import normalize_key
from tagfunnel.sources.feeds import MESSAGE_SCHEMA
from tagfunnel.sources.store import TableStore
from tagfunnel.streaming.pipelines import (
    _batch_id,
    _committed_batches,
    _free_version,
    _run,
    _start,
    deal_by_message,
    read_landing,
)

ALERTS = "utm_key string, alert_at timestamp_ntz, messages long, reads long, read_share double"


def low_read_alerts(spark: SparkSession, landing: str, root: str, wait_hours: int = 24, min_share: float = 0.5,
                    files_per_batch: int = 1000) -> DataFrame:
    """Raise one alert per campaign whose read share is below ``min_share`` at its deadline; returns all alerts so far.

    The deadline of a campaign is its first logged row plus ``wait_hours``, and time is what the log itself says:
    a deadline has come once any row was logged at it or later, also without further rows of the campaign. Only
    messages logged before the deadline count, each once.

    Every micro-batch stores the deadlines known so far with the time reached, the messages still in time, and the
    alerts of the deadlines passed since the batch before. All three are found again after a stop, so a repeated
    batch changes nothing, and an alert is neither lost nor raised twice. The messages are dealt and grouped by id
    first, so one very large campaign spreads over all tasks, and no task holds all messages of the files it reads. A
    batch reads only those logged since its due campaigns began.
    """
    store = TableStore(spark, root)

    def once(name: str, version: str, df: DataFrame) -> DataFrame:
        if not store.version_done(name, version):
            store.write_version(name, df, _free_version(store, name, version))
        done = {_batch_id(path): path for path in _committed_batches(store, name, None)}
        return spark.read.parquet(done[_batch_id(version)])

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if store.version_done("alerts", version):
            return
        rows = batch.select(normalize_key(F.col("UTM_Campaign_Name")).alias("utm_key"), "message_id",
                            F.col("READ").isNotNull().alias("read"), "Logged_At")
        keyed = rows.where("utm_key IS NOT NULL")
        found = keyed.groupBy("utm_key").agg((F.min("Logged_At") + F.make_interval(hours=F.lit(wait_hours))).alias("alert_at")) \
            .withColumn("since", F.lit(batch_id).cast("long"))
        clock = rows.agg(F.max("Logged_At").alias("now"))
        before = _committed_batches(store, "deadlines", batch_id)
        if before:
            known = spark.read.parquet(before[-1])
            found = known.where("utm_key IS NOT NULL").select("utm_key", "alert_at", "since") \
                .unionByName(found.join(known, "utm_key", "left_anti"))
            clock = clock.unionByName(known.select("now")).agg(F.max("now").alias("now"))
        # A row without a key keeps the time reached even before the first campaign.
        deadlines = once("deadlines", version, found.unionByName(
            spark.range(1).select(F.lit(None).cast("string").alias("utm_key")), allowMissingColumns=True)
            .crossJoin(F.broadcast(clock)))
        in_time = keyed.join(deadlines.select("utm_key", "alert_at"), "utm_key").where("Logged_At < alert_at")
        once("in_time", version, deal_by_message(in_time).groupBy("utm_key", "message_id").agg(F.max("read").alias("read"))
             .hint("rebalance"))
        due = deadlines.where("alert_at <= now")
        if before:
            reached = spark.read.parquet(before[-1]).agg(F.max("now").alias("reached"))
            due = due.crossJoin(F.broadcast(reached)).where("reached IS NULL OR alert_at > reached")
        first = due.agg(F.min("since")).first()[0]
        if first is None:
            alerts = spark.createDataFrame([], ALERTS)
        else:
            logged = [path for path in _committed_batches(store, "in_time", batch_id + 1) if _batch_id(path) >= first]
            alerts = deal_by_message(spark.read.parquet(*logged).join(due.select("utm_key", "alert_at"), "utm_key")) \
                .groupBy("utm_key", "alert_at", "message_id").agg(F.max("read").alias("read")) \
                .groupBy("utm_key", "alert_at").agg(F.count(F.lit(1)).alias("messages"), F.count_if("read").alias("reads")) \
                .withColumn("read_share", F.col("reads") / F.col("messages")).where(F.col("read_share") < min_share)
        store.write_version("alerts", alerts, _free_version(store, "alerts", version))

    _run(_start(read_landing(spark, landing, MESSAGE_SCHEMA, files_per_batch), "append", write, f"{root}/checkpoints/low_read_alerts"))
    batches = _committed_batches(store, "alerts", None)
    return spark.read.schema(ALERTS).parquet(*batches) if batches else spark.createDataFrame([], ALERTS)
