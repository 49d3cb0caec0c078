"""Streams over landing folders equal the batch reports, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tagfunnel import streaming as S
from tagfunnel.plans import messages as MS
from tagfunnel.sources.feeds import MESSAGE_SCHEMA
from tagfunnel.streaming import pipelines


def _land(spark, rows, folder, name, mtime_ms):
    """Write rows as one Parquet file and stamp its modification time (oldest files stream first)."""
    tmp = f"{folder}/.stage-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.startswith("part-"))
    os.rename(f"{tmp}/{part}", f"{folder}/{name}.parquet")
    os.utime(f"{folder}/{name}.parquet", (mtime_ms / 1000, mtime_ms / 1000))


def _messages():
    """Made-up log rows: message 2 is logged twice (the copy days later), message 4 has READ before SENT."""
    t = dt.datetime
    return [
        (1, "a", "r1", "WhatsApp", "p", "read", t(2024, 1, 1, 9), t(2024, 1, 1, 9, 1), t(2024, 1, 1, 9, 5), t(2024, 1, 1, 10)),
        (2, "a", "r2", "WhatsApp", "p", "read", t(2024, 1, 1, 9), t(2024, 1, 1, 9, 1), t(2024, 1, 1, 11), t(2024, 1, 1, 12)),
        (3, "b", "r3", "RCS", "q", "failed", t(2024, 1, 1, 21), None, None, t(2024, 1, 1, 22)),
        (2, "a", "r2", "WhatsApp", "p", "read", t(2024, 1, 1, 9), t(2024, 1, 1, 9, 1), t(2024, 1, 1, 11), t(2024, 1, 4, 8)),
        (4, None, None, None, None, "read", t(2024, 1, 2, 9), t(2024, 1, 2, 9), t(2024, 1, 2, 8), t(2024, 1, 2, 10)),
        (5, "b", "r5", "RCS", "q", "delivered", t(2024, 1, 1, 21, 30), t(2024, 1, 1, 21, 31), None, t(2024, 1, 5, 1)),
    ]


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_streams_resume_after_stop(spark, scratch_dir):
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex[:8]}"
    root = f"{scratch_dir}/streams-{uuid.uuid4().hex[:8]}"
    os.makedirs(landing)
    rows = _messages()
    _land(spark, rows[:3], landing, "a", 1_600_000_000_000)
    first_rate = S.streaming_read_rate(spark, landing, root)
    S.streaming_message_dedup(spark, landing, root)
    S.streaming_hourly_reads(spark, landing, root)
    assert first_rate.agg(F.sum("Sent_Count")).first()[0] == 3
    _land(spark, rows[3:], landing, "b", 1_600_000_060_000)
    whole = spark.createDataFrame(rows, MESSAGE_SCHEMA)

    rate = S.streaming_read_rate(spark, landing, root)
    assert _sorted(rate, rate.columns) == _sorted(MS.send_time_read_rate(whole), rate.columns)

    dedup = S.streaming_message_dedup(spark, landing, root)
    assert _sorted(dedup, dedup.columns) == _sorted(MS.message_dedup(whole), dedup.columns)
    assert dedup.count() == 5

    hourly = {r.window_start: (r.messages, r.reads) for r in S.streaming_hourly_reads(spark, landing, root).collect()}
    assert hourly == {dt.datetime(2024, 1, 1, 9): (2, 2), dt.datetime(2024, 1, 1, 21): (2, 0),
                      dt.datetime(2024, 1, 2, 9): (1, 1)}

    again = S.streaming_read_rate(spark, landing, root)
    assert _sorted(again, again.columns) == _sorted(rate, rate.columns)


def test_stream_ingest_equals_file_read(spark, scratch_dir):
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex[:8]}"
    os.makedirs(landing)
    rows = _messages()
    _land(spark, rows[:2], landing, "a", 1_600_000_000_000)
    _land(spark, rows[2:], landing, "b", 1_600_000_060_000)
    stored = S.stream_message_log(spark, landing, f"{scratch_dir}/ingest-{uuid.uuid4().hex[:8]}")
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(landing)
    assert _sorted(stored, stored.columns) == _sorted(files, stored.columns)


def test_seen_ids_are_kept_on_disk(spark, scratch_dir):
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex[:8]}"
    root = f"{scratch_dir}/streams-{uuid.uuid4().hex[:8]}"
    os.makedirs(landing)
    _land(spark, _messages(), landing, "a", 1_600_000_000_000)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    S.streaming_hourly_reads(spark, landing, root)
    stored = {os.path.splitext(name)[1] for _, _, names in os.walk(f"{root}/checkpoints/hourly_reads/state")
              for name in names if name[0].isdigit()}
    # A store on disk writes snapshots of its files, one held in memory writes .delta files.
    assert ".zip" in stored and ".delta" not in stored
    assert spark.conf.get(provider, None) == before


def test_reconciliation_counts_late_copies_once_and_keeps_other_days(spark, scratch_dir):
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex[:8]}"
    root = f"{scratch_dir}/streams-{uuid.uuid4().hex[:8]}"
    os.makedirs(landing)
    rows = _messages()
    t = dt.datetime
    # Made up: message 3 was delivered and read after all, message 6 starts a new day.
    rows += [(3, "b", "r3", "RCS", "q", "read", t(2024, 1, 1, 21), t(2024, 1, 5, 1), t(2024, 1, 5, 2), t(2024, 1, 5, 3)),
             (6, "a", "r6", "RCS", "q", "sent", t(2024, 1, 6, 9), None, None, t(2024, 1, 6, 10))]
    sends = spark.createDataFrame([("a", dt.date(2024, 1, 1), 10), ("c", dt.date(2024, 1, 3), None)],
                                  "utm_key string, Sent_Date_clean date, Sent long")
    for i, part in enumerate([rows[:3], rows[3:7], rows[4:5], rows[7:]]):
        _land(spark, part, landing, f"part-{i}", 1_600_000_000_000 + i * 60_000)
        got = S.streaming_send_log_reconciliation(spark, sends, landing, root)
        want = MS.send_log_reconciliation(sends, spark.read.schema(MESSAGE_SCHEMA).parquet(landing))
        assert _sorted(got, got.columns) == _sorted(want, got.columns)
    # The messages seen so far are in stored tables, not in the memory of a running stream.
    assert not any("state" in folders for _, folders, _ in os.walk(f"{root}/checkpoints"))


def test_no_task_sorts_or_groups_whole_files(spark, scratch_dir):
    path = f"{scratch_dir}/log-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(_messages(), MESSAGE_SCHEMA).write.parquet(path)
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    for df in (pipelines.first_copies(log), pipelines.deal_by_message(log).groupBy("message_id").count()):
        reading = df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[-1]
        assert "Scan" in reading and "Sort" not in reading and "Aggregate" not in reading
