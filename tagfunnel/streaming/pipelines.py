"""Structured Streaming versions of the message-log and lead reports.

Feeds arrive as files in landing folders, oldest first. Every query keeps its
progress in a checkpoint folder, so after a stop it resumes where it left off
without counting a row twice or losing one. Results go to a
:class:`~tagfunnel.sources.store.TableStore` through ``foreachBatch``; each
micro-batch writes a version folder named by its batch id and is published
only once complete, so a replayed batch finds its version done and changes
nothing.

Distinct counts are exact: the streams de-duplicate on the counted keys with
Spark's state store (partitioned like a shuffle, so it spreads over the
cluster, and kept on disk) before aggregating, or count anew the days that a
batch has rows of. The log can arrive days late, so no watermark
drops old state.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfunnel.functions import bare_sale_key, money_sum, ratio
from tagfunnel.operators.aggregates import campaign_rollup
from tagfunnel.operators.ranking import first_per_key
from tagfunnel.plans.campaign import PERFORMANCE_COLUMNS
from tagfunnel.plans.messages import (
    MESSAGE_COLUMNS,
    compare_with_sheet,
    dedup_order,
    keyed_log,
    read_rate_from_counts,
)
from tagfunnel.plans.quality import merge_lead_state
from tagfunnel.sources.cleaning import clean_invoices, clean_leads
from tagfunnel.sources.feeds import INVOICE_SCHEMA, MESSAGE_SCHEMA
from tagfunnel.sources.store import TableStore, _jvm_path, path_exists

# Files taken into one micro-batch, so that a backlog is worked off in few large batches.
FILES_PER_BATCH = 1000

# The ids seen so far grow with the log, so state lives on disk and the memory of all stores together is bounded.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the stored rows would cost another lookup for each new id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(folder))


def landing_schema(spark: SparkSession, folder: str) -> T.StructType:
    """Schema of the files already in a landing folder (streams need it up front)."""
    return spark.read.parquet(folder).schema


def snapshot_sink(store: TableStore, name: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer storing each batch's complete result as a version of ``name``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if not store.version_done(name, version):
            out = transform(batch) if transform else batch
            version = store.write_version(name, out, _free_version(store, name, version))
        store.publish(name, version)
    return write


def _free_version(store: TableStore, name: str, version: str) -> str:
    """``version`` unless an unfinished folder of that name is left from a stopped attempt."""
    if path_exists(store.spark, f"{store.root}/{name}/{version}"):
        return f"{version}-retry-{uuid.uuid4().hex[:8]}"
    return version


def deal_by_message(rows: DataFrame) -> DataFrame:
    """``rows`` spread by message over all shuffle partitions, to be grouped by message next.

    A task then holds its share of the messages, not all those of the files it reads. The number is given, because
    adaptive execution merges partitions by their compressed size, which says little about how many ids they hold.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "message_id")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, mode: str, sink, checkpoint: str):
    """Start a stream that keeps its state as ``STATE_ON_DISK`` says.

    A stream copies the session's settings when it starts, so the session has its own again afterwards.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            conf.set(key, value)
        return (df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def streaming_read_rate(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Weekday-and-hour read rate kept current as the message log arrives; returns the final table.

    Counts per (weekday, hour) are additive, so the state is one row per slot.
    """
    store = TableStore(spark, root)
    stream = read_landing(spark, landing, MESSAGE_SCHEMA)
    counts = stream.groupBy(F.dayofweek("SENT").alias("Day_Number"), F.hour("SENT").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Sent_Count"), F.count("READ").alias("Read_Count"))
    _run(_start(counts, "complete", snapshot_sink(store, "read_rate", read_rate_from_counts), f"{root}/checkpoints/read_rate"))
    return store.read("read_rate")


def streaming_hourly_reads(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Distinct messages and distinct read messages per hour of sending, late rows included.

    Each row contributes a ('sent', hour, id) fact and, when read, a ('read',
    hour, id) fact; de-duplicating the facts in the state store makes a
    message logged twice count once, however late its copy arrives.
    """
    store = TableStore(spark, root)
    stream = read_landing(spark, landing, MESSAGE_SCHEMA)
    hour = F.date_trunc("hour", F.col("SENT")).cast("timestamp_ntz")
    facts = stream.select(hour.alias("window_start"), "message_id", F.explode(F.array(
        F.lit("sent"), F.when(F.col("READ").isNotNull(), F.lit("read")))).alias("kind")) \
        .where(F.col("kind").isNotNull()).dropDuplicates(["kind", "window_start", "message_id"])
    counts = facts.groupBy("window_start").agg(
        F.count_if(F.col("kind") == "sent").alias("messages"), F.count_if(F.col("kind") == "read").alias("reads"))
    _run(_start(counts, "complete", snapshot_sink(store, "hourly_reads"), f"{root}/checkpoints/hourly_reads"))
    return store.read("hourly_reads").select("window_start", "messages", "reads")


def streaming_send_log_reconciliation(spark: SparkSession, sends: DataFrame, landing: str, root: str) -> DataFrame:
    """Send sheet against message log per campaign key and day, kept current as the log arrives.

    ``sends`` is the cleaned send table; every micro-batch stores the whole
    comparison anew. The log is kept by day of sending, so a batch counts only
    the days it has rows of, with what was logged for them before, and a copy
    logged days later still counts once. All other days keep their counts.
    """
    store = TableStore(spark, root)
    name, log = "send_log_reconciliation", "logged_by_day"

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if not store.version_done(log, version):
            rows = keyed_log(batch).where(F.col("message_id").isNotNull()).select(
                "utm_key", "day", "message_id", F.col("DELIVERED").isNotNull().alias("delivered"),
                F.col("READ").isNotNull().alias("read"), F.col("day").alias("sent_day"))
            store.write_version(log, rows.hint("rebalance", "sent_day"), _free_version(store, log, version), ["sent_day"])
        batches = _committed_batches(store, log, batch_id + 1)
        fs, latest = _jvm_path(spark, batches[-1])
        days = [st.getPath().getName() for st in fs.listStatus(latest) if st.isDirectory()]
        counts = []
        if days:
            folders = ",".join(path.rsplit("/", 1)[-1] for path in batches)
            counts.append(_count_messages(spark.read.parquet(f"{store.root}/{log}/{{{folders}}}/{{{','.join(days)}}}")))
        if store.exists(name):
            touched = [day.removeprefix("sent_day=") for day in days]
            counts.append(store.read(name).where((F.col("logged") > 0) & ~F.col("day").cast("string").isin(touched))
                          .select("utm_key", "day", "logged", "delivered", "read"))
        logged = functools.reduce(DataFrame.unionByName, counts) if counts else _count_messages(
            spark.createDataFrame([], "utm_key string, day date, message_id long, delivered boolean, read boolean"))
        store.replace(name, compare_with_sheet(sends, logged))

    _run(_start(read_landing(spark, landing, MESSAGE_SCHEMA), "append", write, f"{root}/checkpoints/{log}"))
    return store.read(name)


def _count_messages(rows: DataFrame) -> DataFrame:
    """Distinct messages per campaign key and day: all, delivered and read."""
    return deal_by_message(rows).groupBy("utm_key", "day", "message_id") \
        .agg(F.max("delivered").alias("delivered"), F.max("read").alias("read")) \
        .groupBy("utm_key", "day").agg(F.count(F.lit(1)).alias("logged"), F.count_if("delivered").alias("delivered"),
                                       F.count_if("read").alias("read"))


def first_copies(batch: DataFrame) -> DataFrame:
    """The first logged copy of each message. Rows are dealt by message before they are sorted, so no task sorts whole files."""
    return first_per_key(batch.repartition("message_id"), ["message_id"], dedup_order()).select(*MESSAGE_COLUMNS)


def streaming_message_dedup(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Append each message once to the stored message table, dropping copies logged later.

    Within a micro-batch the first logged copy is kept; a message already
    stored by an earlier batch is dropped by an anti join on its id. Each
    batch's new rows form one version folder of the table.
    """
    store = TableStore(spark, root)
    name = "messages_once"

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if store.version_done(name, version):
            return
        firsts = first_copies(batch)
        earlier = _committed_batches(store, name, batch_id)
        if earlier:
            seen = spark.read.parquet(*earlier).select("message_id")
            firsts = firsts.join(seen, "message_id", "left_anti")
        store.write_version(name, firsts, _free_version(store, name, version))

    stream = read_landing(spark, landing, MESSAGE_SCHEMA)
    _run(_start(stream, "append", write, f"{root}/checkpoints/message_dedup"))
    batches = _committed_batches(store, name, None)
    if not batches:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*batches)


def stream_message_log(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Store the message log as it arrives, every row once, typed by the declared schema.

    Rows are appended unchanged (repeats and late rows included); the stored
    table equals the log read as files.
    """
    store = TableStore(spark, root)
    name = "message_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if not store.version_done(name, version):
            store.write_version(name, batch.select(*MESSAGE_COLUMNS), _free_version(store, name, version))

    _run(_start(read_landing(spark, landing, MESSAGE_SCHEMA), "append", write, f"{root}/checkpoints/message_log"))
    batches = _committed_batches(store, name, None)
    if not batches:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*batches)


def _batch_id(path: str) -> int:
    return int(path.rsplit("/", 1)[-1].split("-")[1])


def _committed_batches(store: TableStore, name: str, before: int | None) -> list[str]:
    """Finished batch folders of an append-only table, optionally only those before a batch id."""
    fs, folder = _jvm_path(store.spark, f"{store.root}/{name}")
    if not fs.exists(folder):
        return []
    best: dict[int, str] = {}
    for st in fs.listStatus(folder):
        path = st.getPath().toString()
        if not st.getPath().getName().startswith("batch-"):
            continue
        bid = _batch_id(path)
        if (before is None or bid < before) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            best.setdefault(bid, path)
    return [best[k] for k in sorted(best)]


def lead_state(store: TableStore) -> DataFrame | None:
    """The latest state of every lead after all stored batches: the merged table plus the changes since."""
    table, waiting, _ = _lead_state_parts(store)
    if not waiting:
        return table
    return merge_lead_state(table, store.spark.read.parquet(*waiting))


def _lead_state_parts(store: TableStore) -> tuple[DataFrame | None, list[str], int]:
    """The merged table, the folders of changes not merged yet, and the last batch stored."""
    path = store.current_path("lead_state")
    merged = int(path.rsplit("/", 1)[-1].split("-")[1]) if path else -1
    batches = {_batch_id(p): p for p in _committed_batches(store, "lead_state_changes", None)}
    return (store.spark.read.parquet(path) if path else None,
            [p for batch_id, p in batches.items() if batch_id > merged], max(batches, default=-1))


def streaming_lead_state(spark: SparkSession, landing: str, root: str, merge_every: int = 8,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest state per lead, kept current as exports arrive; :func:`lead_state` reads it at any time.

    A stored row is replaced only by an export with a later ``Updated_At``,
    so batches may replay or arrive out of order without changing the result.
    Each micro-batch stores its own latest rows, which count from then on. Every
    ``merge_every`` batches they are merged into the main table, so neither the
    table is rewritten for each batch nor do readers merge many of them. The
    table's version names the last batch merged, from which it goes on after a stop.
    """
    store = TableStore(spark, root)
    changes = "lead_state_changes"
    schema = landing_schema(spark, landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if not store.version_done(changes, version):
            store.write_version(changes, merge_lead_state(None, batch), _free_version(store, changes, version))
        _, waiting, last = _lead_state_parts(store)
        if len(waiting) >= merge_every:
            store.publish("lead_state", store.write_version(
                "lead_state", lead_state(store), f"upto-{last:012d}-{uuid.uuid4().hex[:8]}"))

    _run(_start(read_landing(spark, landing, schema, files_per_batch), "append", write, f"{root}/checkpoints/lead_state"))
    return lead_state(store)


def streaming_campaign_performance(spark: SparkSession, sends: DataFrame, leads_landing: str,
                                   invoices_landing: str, root: str) -> DataFrame:
    """Per-key campaign performance kept current as leads and invoice lines stream in.

    ``sends`` is the cleaned send table. Three stateful streams keep, per
    campaign key, the distinct lead ids, the distinct unguarded sale keys and
    the summed revenue; the stored table joins them to the send rollup.
    """
    store = TableStore(spark, root)
    lead_schema = landing_schema(spark, leads_landing)
    raw_invoice_schema = landing_schema(spark, invoices_landing)
    leads = clean_leads(read_landing(spark, leads_landing, lead_schema))
    raw_lines = read_landing(spark, invoices_landing, raw_invoice_schema)
    lines = clean_invoices(raw_lines.select([F.col(f"`{src}`").cast("string").alias(f.name)
                                             for src, f in zip(raw_lines.columns, INVOICE_SCHEMA.fields)]))

    lead_counts = leads.where(F.col("utm_key").isNotNull()).select("utm_key", "Lead_Id") \
        .dropDuplicates(["utm_key", "Lead_Id"]).groupBy("utm_key").agg(F.count("Lead_Id").alias("Lead"))
    sale_counts = lines.where(F.col("utm_key").isNotNull()).select(
        "utm_key", bare_sale_key(F.col("Invoice_number"), F.col("Invoice_model_number")).alias("bare")) \
        .where(F.col("bare").isNotNull()).dropDuplicates(["utm_key", "bare"]) \
        .groupBy("utm_key").agg(F.count(F.lit(1)).alias("Sale"))
    revenue = lines.where(F.col("utm_key").isNotNull()).groupBy("utm_key").agg(
        money_sum(F.col("Invoice_billing_amount")).alias("Revenue"))

    for name, df in (("lead_counts", lead_counts), ("sale_counts", sale_counts), ("revenue", revenue)):
        _run(_start(df, "complete", snapshot_sink(store, name), f"{root}/checkpoints/{name}"))

    rollup = campaign_rollup(sends)
    joined = rollup.join(store.read("lead_counts"), "utm_key", "left") \
        .join(store.read("sale_counts"), "utm_key", "left").join(store.read("revenue"), "utm_key", "left")
    joined = joined.withColumns({
        "Lead": F.coalesce(F.col("Lead"), F.lit(0)).cast("long"),
        "Sale": F.coalesce(F.col("Sale"), F.lit(0)).cast("long"),
        "Revenue": F.coalesce(F.col("Revenue").cast("double"), F.lit(0.0)),
    })
    performance = joined.withColumn("ROAS", ratio(F.col("Revenue"), F.col("Cost"))).select(*PERFORMANCE_COLUMNS)
    return store.replace("campaign_performance", performance)


__all__ = ["landing_schema", "read_landing", "snapshot_sink", "streaming_campaign_performance",
           "streaming_hourly_reads", "streaming_lead_state", "streaming_message_dedup", "streaming_read_rate",
           "streaming_send_log_reconciliation", "stream_message_log"]
