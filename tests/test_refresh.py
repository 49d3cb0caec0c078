"""Refresh runs: dependency order, atomic publication, failure safety, resume and incremental loads."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest

from helpers import differing
from tagfunnel import jobs
from tagfunnel.plans import refresh as R
from tagfunnel.sources.feeds import INVOICES, LEADS, SENDS


def _copy_feeds(src: str, dst: str) -> tuple[str, str, str]:
    os.makedirs(dst)
    paths = []
    for t in (SENDS, LEADS, INVOICES):
        os.makedirs(f"{dst}/{t}")
        shutil.copyfile(f"{src}/{t}.parquet", f"{dst}/{t}/part-0.parquet")
        paths.append(f"{dst}/{t}")
    return tuple(paths)


def test_full_refresh_publishes_fifteen_tables_and_survives_a_bad_run(spark, data_root, scratch_dir):
    feeds = _copy_feeds(f"{data_root}/sf0.001", f"{scratch_dir}/feeds-{uuid.uuid4().hex[:8]}")
    root = f"{scratch_dir}/refresh-{uuid.uuid4().hex[:8]}"
    counts = dict(R.refresh_all_reports(spark, *feeds, root, "2024-07-15").collect())
    assert set(counts) == set(R.ALL_TABLES)
    store = R.RunStore(spark, root)
    first = store.current()
    assert store.read_current("campaign_performance").count() == counts["campaign_performance"]
    assert spark.newSession().table(f"{R.own_schema(root)}.campaign_funnel").count() == 6 * counts["campaign_performance"]

    bad = spark.read.parquet(feeds[0]).limit(1).selectExpr("*").withColumnRenamed("Sent_Date", "__d") \
        .selectExpr("*", "'2024-13-45' AS Sent_Date").drop("__d").select(*spark.read.parquet(feeds[0]).columns)
    bad.write.mode("append").parquet(feeds[0])
    with pytest.raises(Exception):
        R.refresh_all_reports(spark, *feeds, root, "2024-07-15")
    assert store.current() == first
    assert spark.newSession().table(f"{R.own_schema(root)}.campaign_funnel").count() == 6 * counts["campaign_performance"]
    assert store.read_current("campaign_performance").count() == counts["campaign_performance"]


def test_published_names_belong_to_one_job_and_switch_together(spark, data_root, scratch_dir, monkeypatch):
    first = _copy_feeds(f"{data_root}/sf0.001", f"{scratch_dir}/feeds-{uuid.uuid4().hex[:8]}")
    second = _copy_feeds(f"{data_root}/sf0.01", f"{scratch_dir}/feeds-{uuid.uuid4().hex[:8]}")
    roots = [f"{scratch_dir}/refresh-{uuid.uuid4().hex[:8]}" for _ in range(2)]
    schema = f"reports_{uuid.uuid4().hex[:8]}"

    def publish(feeds):
        return dict(R.publish_report_catalog(spark, *feeds, roots[0], "2024-07-15", schema).collect())

    def seen():
        return {n: spark.newSession().table(f"{schema}.{n}").count() for n in small}

    small = publish(first)
    assert set(small) == {*R.ALL_TABLES, "campaign_funnel", "monthly_funnel"}
    assert small["campaign_funnel"] == 6 * small["campaign_performance"]
    cleaned = [f(r(spark, p)) for f, r, p in ((R.clean_sends, R.read_sends, second[0]), (R.clean_leads, R.read_leads, second[1]),
                                              (R.clean_invoices, R.read_invoices, second[2]))]
    campaign = dict(R.campaign_reports_refresh(spark, *cleaned, roots[1], "run").collect())
    monthly = dict(R.monthly_reports_refresh(spark, *cleaned, f"{roots[1]}-m", "run", "2024-07-15").collect())
    assert seen() == small
    totals = spark.table(f"{R.own_schema(roots[1])}.control_totals").first()
    assert totals.total_lead == spark.table(f"{R.own_schema(roots[1])}.campaign_aging").selectExpr("sum(Lead)").first()[0]

    sql = spark.sql
    with monkeypatch.context() as stop:  # the run ends halfway through the names
        stop.setattr(type(spark), "sql", lambda self, text: 1 / 0 if "monthly_funnel" in text else sql(text))
        with pytest.raises(ZeroDivisionError):
            publish(second)
    assert seen() == small
    large = publish(second)
    assert large["campaign_performance"] == campaign["campaign_performance"] > small["campaign_performance"]
    assert large | campaign | monthly == large == seen() and publish(second) == large


def test_only_an_unpublished_run_is_resumed(spark, data_root, scratch_dir):
    feeds = _copy_feeds(f"{data_root}/sf0.001", f"{scratch_dir}/feeds-{uuid.uuid4().hex[:8]}")
    root = f"{scratch_dir}/refresh-{uuid.uuid4().hex[:8]}"
    store = R.RunStore(spark, root)
    stopped = "full-" + R.run_id_for(spark, list(feeds), "2024-07-15")
    store.write(stopped, "sends_clean", R.clean_sends(R.read_sends(spark, feeds[0])))
    before = store.table_path(stopped, "sends_clean")
    first = dict(R.refresh_all_reports(spark, *feeds, root, "2024-07-15").collect())
    assert store.current() == stopped and store.table_path(stopped, "sends_clean") == before
    assert dict(R.refresh_all_reports(spark, *feeds, root, "2024-07-15").collect()) == first
    assert store.current() != stopped


def test_new_partitions_appear_in_refresh_and_reports(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/parts-{uuid.uuid4().hex[:8]}"
    for t in (SENDS, LEADS, INVOICES):
        os.makedirs(f"{folder}/{t}.parquet/day=1")
        shutil.copyfile(f"{data_root}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet/day=1/a.parquet")
    feeds = [f"{folder}/{t}.parquet" for t in (SENDS, LEADS, INVOICES)]
    root = f"{scratch_dir}/refresh-{uuid.uuid4().hex[:8]}"
    first = dict(R.refresh_all_reports(spark, *feeds, root, "2024-07-15").collect())
    loaded = dict(R.incremental_refresh(spark, *feeds, f"{root}-inc", "2024-07-15").collect())
    attributed = jobs.lead_campaign_attribution(spark, folder).count()
    os.makedirs(f"{feeds[1]}/day=2")
    shutil.copyfile(f"{data_root}/sf0.001/{LEADS}.parquet", f"{feeds[1]}/day=2/b.parquet")
    assert dict(R.refresh_all_reports(spark, *feeds, root, "2024-07-15").collect())["leads_clean"] \
        == 2 * first["leads_clean"]
    assert jobs.lead_campaign_attribution(spark, folder).count() == 2 * attributed
    again = dict(R.incremental_refresh(spark, *feeds, f"{root}-inc", "2024-07-15").collect())
    assert loaded["leads_clean"] == first["leads_clean"] and again["leads_clean"] == 2 * first["leads_clean"]


def test_report_reads_only_its_own_feeds(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/sends-only-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    shutil.copyfile(f"{data_root}/sf0.001/{SENDS}.parquet", f"{folder}/{SENDS}.parquet")
    assert jobs.campaign_rollup_by_key(spark, folder).count() > 0


def test_incremental_equals_full_rebuild(spark, data_root, scratch_dir):
    base = f"{scratch_dir}/inc-{uuid.uuid4().hex[:8]}"
    src = f"{data_root}/sf0.001"
    landing = {t: f"{base}/landing/{t}" for t in (SENDS, LEADS, INVOICES)}
    for t in landing:
        os.makedirs(landing[t])
        shutil.copyfile(f"{src}/{t}.parquet", f"{landing[t]}/a.parquet")
    root = f"{base}/state"
    first = dict(R.incremental_refresh(spark, landing[SENDS], landing[LEADS], landing[INVOICES], root, "2024-07-15").collect())
    again = dict(R.incremental_refresh(spark, landing[SENDS], landing[LEADS], landing[INVOICES], root, "2024-07-15").collect())
    assert again == first
    for t in landing:
        shutil.copyfile(f"{src}/{t}.parquet", f"{landing[t]}/b-repeat.parquet")
    grown = dict(R.incremental_refresh(spark, landing[SENDS], landing[LEADS], landing[INVOICES], root, "2024-07-15").collect())
    full = dict(R.refresh_all_reports(spark, landing[SENDS], landing[LEADS], landing[INVOICES],
                                      f"{base}/full", "2024-07-15").collect())
    assert grown == full
    grown_run, full_run = R.RunStore(spark, root), R.RunStore(spark, f"{base}/full")
    for name in R.ALL_TABLES:
        pair = [[tuple(r) for r in store.read_current(name).collect()] for store in (grown_run, full_run)]
        assert differing(*pair) == ([], []), name
    assert grown["leads_clean"] == 2 * first["leads_clean"]
    ledger = R.FileLedger(spark, root)
    assert all(len(ledger.loads(t)) == 2 for t in landing)
    assert not os.path.exists(f"{root}/runs/{grown_run.current()}/leads_clean")


def test_changed_file_replaces_its_rows(spark, data_root, scratch_dir):
    base = f"{scratch_dir}/changed-{uuid.uuid4().hex[:8]}"
    feeds = _copy_feeds(f"{data_root}/sf0.001", f"{base}/feeds")
    root = f"{base}/state"
    shutil.copyfile(f"{feeds[1]}/part-0.parquet", f"{feeds[1]}/part-1.parquet")
    first = dict(R.incremental_refresh(spark, *feeds, root, "2024-07-15").collect())
    os.utime(f"{feeds[1]}/part-1.parquet", (1, 1))
    assert dict(R.incremental_refresh(spark, *feeds, root, "2024-07-15").collect()) == first

    spark.read.parquet(f"{feeds[1]}/part-0.parquet").limit(10).coalesce(1).write.parquet(f"{base}/shorter")
    part = next(p for p in os.listdir(f"{base}/shorter") if p.startswith("part-"))
    shutil.copyfile(f"{base}/shorter/{part}", f"{feeds[1]}/part-1.parquet")
    changed = dict(R.incremental_refresh(spark, *feeds, root, "2024-07-15").collect())
    assert changed["leads_clean"] == first["leads_clean"] // 2 + 10
    assert changed == dict(R.refresh_all_reports(spark, *feeds, f"{base}/full", "2024-07-15").collect())


def test_only_the_changed_file_is_loaded_again(spark, tmp_path):
    feed, ledger, read = tmp_path / "feed", R.FileLedger(spark, str(tmp_path / "state")), []
    (feed / "day=1").mkdir(parents=True)

    def load(**texts):
        for name, text in texts.items():
            (feed / "day=1" / f"{name} 1%.txt").write_text(text)
        read.clear()
        rows = R.load_new_files(spark, ledger, "words", str(feed), lambda s, paths: read.extend(paths) or s.read.text(paths),
                                lambda df: df.select("value"))
        return sorted(r.value for r in spark.read.parquet(rows).collect()), len(read)

    assert load(none="") == ([], 1)
    assert load(a="one", b="two\ntwo", c="three") == (["one", "three", "two", "two"], 3)
    assert load() == (["one", "three", "two", "two"], 0)
    (feed / "day=1" / "c 1%.txt").unlink()
    assert load(b="second") == (["one", "second", "three"], 1)
    assert load(b="") == (["one", "three"], 1)
    assert load(none="four") == (["four", "one", "three"], 1)


def test_file_corrected_at_the_same_size_is_loaded_again(spark, tmp_path):
    feed, ledger = tmp_path / "feed", R.FileLedger(spark, str(tmp_path / "state"))
    feed.mkdir()
    for time, word in enumerate(["old", "new"], 1):
        (feed / "a.txt").write_text(word)
        os.utime(feed / "a.txt", (time, time))
        rows = R.load_new_files(spark, ledger, "words", str(feed), lambda s, paths: s.read.text(paths), lambda df: df)
        assert [r.value for r in spark.read.parquet(rows).collect()] == [word]
