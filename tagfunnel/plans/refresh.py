"""Rebuilding the stored tables: full refresh, the two report families, and incremental loads.

A run writes every table into its own run folder and publishes the run with
one pointer file at the end, so readers switch from the previous complete set
of tables to the new one at once, a failed run (for instance on a malformed
``Sent_Date``) leaves the previous results whole, and no run overwrites a
table it reads. The run id is derived from the input files and ``as_of``, so
re-running after a stop finds the tables already finished and skips them.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
import json
import operator
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfunnel.functions import money_sum
from tagfunnel.plans import campaign as C
from tagfunnel.plans import monthly as M
from tagfunnel.sources.cleaning import clean_invoices, clean_leads, clean_sends
from tagfunnel.sources.feeds import INVOICES, LEADS, SENDS, read_invoices, read_leads, read_sends
from tagfunnel.sources.store import _jvm_path, list_files, list_files_all, path_exists, read_text, write_text

CLEANED_TABLES = ("sends_clean", "leads_clean", "invoices_clean")
CAMPAIGN_TABLES = ("campaign_performance", "campaign_aging", "campaign_brand_mix", "conversion_curve",
                   "campaign_scorecard")
MONTHLY_TABLES = ("monthly_channel_kpis", "daily_send_outcomes", "monthly_aging", "monthly_campaign_mix",
                  "monthly_brand_contribution", "monthly_financial_summary")
ALL_TABLES = (*CLEANED_TABLES, "invoice_campaign_mapping", *CAMPAIGN_TABLES, *MONTHLY_TABLES)

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])


def run_id_for(spark: SparkSession, inputs: list[str], as_of) -> str:
    """Stable id of a run: a digest of the input files (path, size, time) and ``as_of``."""
    listing = []
    for path in inputs:
        files = list_files(spark, path)
        listing.append([path, files or [path]])
    text = json.dumps({"inputs": listing, "as_of": str(as_of)}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


class RunStore:
    """Run folders of tables under one root, with the published run named by pointer files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, run: str, name: str) -> str:
        return f"{self.root}/runs/{run}/_done/{name}"

    def table_path(self, run: str, name: str) -> str | None:
        """Folder of the finished write of ``name`` in ``run``, or a pattern of its folders, or None."""
        folder = read_text(self.spark, self._marker(run, name))
        return folder.strip() if folder else None

    def done(self, run: str, name: str) -> bool:
        return self.table_path(run, name) is not None

    def write(self, run: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``name`` into the run unless it is already finished; return the stored table.

        Each attempt writes a folder of its own and the finished one is recorded
        afterwards, so a write cut short by a stop is simply redone, and when
        two jobs write the same table at once the first recorded one is kept.
        """
        if not self.done(run, name):
            folder = f"{self.root}/runs/{run}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(folder)
            try:
                write_text(self.spark, self._marker(run, name), folder)
            except Exception:
                if not self.done(run, name):
                    raise
        return self.read(run, name)

    def adopt(self, run: str, name: str, path: str) -> DataFrame:
        """Make ``name`` of the run the finished rows under ``path``, which may be a pattern, without copying them."""
        if not self.done(run, name):
            write_text(self.spark, self._marker(run, name), path)
        return self.read(run, name)

    def read(self, run: str, name: str) -> DataFrame:
        path = self.table_path(run, name)
        if path is None:
            raise FileNotFoundError(f"{name} is not finished in run {run}")
        return self.spark.read.parquet(path)

    def unpublished(self, run: str) -> str:
        """``run``, to resume it, or a new id for the same input if that run was already published."""
        return f"{run}-{uuid.uuid4().hex[:8]}" if path_exists(self.spark, self._marker(run, "_published")) else run

    def publish(self, run: str) -> None:
        if not path_exists(self.spark, self._marker(run, "_published")):
            write_text(self.spark, self._marker(run, "_published"), run)
        stamp = f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{run[:8]}"
        write_text(self.spark, f"{self.root}/_published/{stamp}", run)

    def current(self) -> str | None:
        pointers = list_files_all(self.spark, f"{self.root}/_published")
        return read_text(self.spark, pointers[-1]).strip() if pointers else None

    def read_current(self, name: str) -> DataFrame:
        run = self.current()
        if run is None:
            raise FileNotFoundError(f"no published run under {self.root}")
        return self.read(run, name)

    def counts(self, run: str, names) -> DataFrame:
        rows = [(n, self.read(run, n).count()) for n in names]
        return self.spark.createDataFrame(rows, COUNT_SCHEMA)


def run_concurrently(tasks: list, workers: int = 4) -> None:
    """Run independent Spark writes from a few driver threads; Spark schedules their jobs side by side.

    Every task runs to the end; the first error is raised afterwards.
    """
    errors = []
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(t) for t in tasks]:
            try:
                future.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]


def _campaign_tasks(store: RunStore, run: str, sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> list:
    def performance_then_scorecard():
        perf = store.write(run, "campaign_performance", C.campaign_performance(sends, leads, invoices))
        store.write(run, "campaign_scorecard", C.campaign_scorecard(perf, sends, invoices))

    return [
        performance_then_scorecard,
        lambda: store.write(run, "campaign_aging", C.campaign_aging(sends, leads, invoices)),
        lambda: store.write(run, "campaign_brand_mix", C.campaign_brand_mix(sends, leads, invoices)),
        lambda: store.write(run, "conversion_curve", C.conversion_curve(sends, leads, invoices)),
    ]


def _monthly_tasks(store: RunStore, run: str, sends: DataFrame, leads: DataFrame, invoices: DataFrame,
                   as_of) -> list:
    return [
        lambda: store.write(run, "monthly_channel_kpis", M.monthly_channel_kpis(sends, leads, invoices)),
        lambda: store.write(run, "daily_send_outcomes", M.daily_send_outcomes(sends, leads, invoices)),
        lambda: store.write(run, "monthly_aging", M.monthly_aging(sends, leads, invoices)),
        lambda: store.write(run, "monthly_campaign_mix", M.monthly_campaign_mix(sends, leads, invoices, as_of)),
        lambda: store.write(run, "monthly_brand_contribution", M.monthly_brand_contribution(leads, invoices, as_of)),
        lambda: store.write(run, "monthly_financial_summary",
                            M.monthly_financial_summary(sends, leads, invoices)),
    ]


def own_schema(root: str) -> str:
    """The catalog schema for the views over the tables under ``root``, so that no two roots share names."""
    return f"tagfunnel_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _one_of(spark: SparkSession, paths: dict[str, str], newest: str, choice: str) -> str:
    """A query that returns the table of that slot of ``paths`` that ``choice`` names, in the newest table's columns."""
    fields = spark.read.parquet(paths[newest]).schema.fields

    def branch(slot: str) -> str:
        present = set(spark.read.parquet(paths[slot]).columns)
        columns = ", ".join(f"TRY_CAST({f'`{f.name}`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) "
                            f"AS `{f.name}`" for f in fields)
        return f"SELECT {columns} FROM parquet.`{paths[slot]}` WHERE '{slot}' = (SELECT slot FROM {choice})"

    return " UNION ALL ".join(map(branch, sorted(paths)))


def define_views(spark: SparkSession, store: RunStore, run: str, tables, schema: str) -> list[str]:
    """Name the finished tables of a run, and the views over them, in a catalog schema; returns the names.

    The names outlive the session. Each one can read two runs, and one view, ``published_run``, says which: the new
    run takes the place of the run before the published one, and replacing that view switches all names at once.
    Until then, also after a stop, every name gives the rows of the run published before.
    """
    choice = f"{schema}.published_run"

    def define(name: str, query: str) -> str:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")
        return name

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if not spark.catalog.tableExists(choice):
        define("published_run", "SELECT 'none' AS slot, '' AS root, '' AS run")
    slot, root, published = spark.table(choice).first()
    target, before = "even" if slot == "odd" else "odd", RunStore(spark, root)
    names = []
    for t in tables:
        paths = {target: store.table_path(run, t)}
        if published and (path := before.table_path(published, t)):
            paths[slot] = path
        names.append(define(t, _one_of(spark, paths, target, choice)))

    def funnel(keep, stages, source: str) -> str:
        rows = ", ".join(f"named_struct('Stage', '{stage}', 'Value', CAST({column} AS BIGINT), 'Stage_Order', {i})"
                         for i, (stage, column) in enumerate(stages, 1))
        return f"SELECT {', '.join(keep)}, inline(array({rows})) FROM {source}"

    if "campaign_performance" in tables:
        names.append(define("campaign_funnel", funnel(C.DIMS, C.FUNNEL_STAGES, f"{schema}.campaign_performance")))
    if "campaign_aging" in tables:
        define("control_totals", "SELECT CAST(sum(Lead) AS BIGINT) AS total_lead, CAST(sum(Sale) AS BIGINT) AS "
                                 f"total_sale, sum(Revenue) AS total_revenue FROM {schema}.campaign_aging")
    if "monthly_channel_kpis" in tables:
        keys = ["Month", "Month_Label", "Channel"]
        sums = ", ".join(f"sum({c}) AS {c}" for _, c in M.FUNNEL_STAGES)
        source = f"(SELECT {', '.join(keys)}, {sums} FROM {schema}.monthly_channel_kpis GROUP BY ALL)"
        names.append(define("monthly_funnel", funnel(keys, M.FUNNEL_STAGES, source)))
    define("published_run", f"SELECT '{target}' AS slot, '{store.root}' AS root, '{run}' AS run")
    return names


def publish_report_catalog(spark: SparkSession, sends_path: str, leads_path: str, invoices_path: str, root: str,
                           as_of: str | _dt.date | None = None, schema: str = "default") -> DataFrame:
    """Refresh all tables and name them and the two funnel views in ``schema``, for any session on the catalog.

    No other refresh writes names there. Returns (relation_name, row_count) as another session sees them.
    """
    refresh_all_reports(spark, sends_path, leads_path, invoices_path, root, as_of)
    store = RunStore(spark, root)
    names = define_views(spark, store, store.current(), ALL_TABLES, schema)
    other = spark.newSession()
    return spark.createDataFrame([(n, other.table(f"{schema}.{n}").count()) for n in names],
                                 "relation_name string, row_count long")


def build_all(store: RunStore, run: str, raw_sends: DataFrame, raw_leads: DataFrame,
              raw_invoices: DataFrame, as_of) -> None:
    """Write the three cleaned tables, then the mapping and the eleven reports, into ``run``."""
    sends = store.write(run, "sends_clean", clean_sends(raw_sends))
    leads = store.write(run, "leads_clean", clean_leads(raw_leads))
    invoices = store.write(run, "invoices_clean", clean_invoices(raw_invoices))
    build_reports(store, run, sends, leads, invoices, as_of)


def build_reports(store: RunStore, run: str, sends: DataFrame, leads: DataFrame, invoices: DataFrame, as_of) -> None:
    """Write the mapping and the eleven reports into ``run`` from its cleaned tables."""
    run_concurrently([
        lambda: store.write(run, "invoice_campaign_mapping", C.invoice_campaign_mapping(invoices, sends)),
        *_campaign_tasks(store, run, sends, leads, invoices),
        *_monthly_tasks(store, run, sends, leads, invoices, as_of),
    ])


def refresh_all_reports(spark: SparkSession, sends_path: str, leads_path: str, invoices_path: str,
                        root: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Rebuild all fifteen stored tables from the raw feed files and publish them together.

    Every call reads the feeds as they are now, in partition folders too; only a
    run that stopped before it was published is resumed. Returns (table_name, row_count) per stored table. The funnel views are
    defined over the published tables, in a schema of the root's own (:func:`own_schema`).
    """
    as_of = as_of or _dt.date.today().isoformat()
    store = RunStore(spark, root)
    run = store.unpublished("full-" + run_id_for(spark, [sends_path, leads_path, invoices_path], as_of))
    build_all(store, run, read_sends(spark, sends_path), read_leads(spark, leads_path),
              read_invoices(spark, invoices_path), as_of)
    store.publish(run)
    define_views(spark, store, run, ALL_TABLES, own_schema(root))
    return store.counts(run, ALL_TABLES)


def campaign_reports_refresh(spark: SparkSession, sends: DataFrame, leads: DataFrame, invoices: DataFrame,
                             root: str, run: str) -> DataFrame:
    """Rebuild the five campaign-grain reports from cleaned tables; performance before scorecard."""
    store = RunStore(spark, root)
    run_concurrently(_campaign_tasks(store, run, sends, leads, invoices))
    store.publish(run)
    define_views(spark, store, run, CAMPAIGN_TABLES, own_schema(root))
    return store.counts(run, CAMPAIGN_TABLES)


def monthly_reports_refresh(spark: SparkSession, sends: DataFrame, leads: DataFrame, invoices: DataFrame,
                            root: str, run: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Rebuild the six month-grain and day-grain reports from cleaned tables."""
    as_of = as_of or _dt.date.today().isoformat()
    store = RunStore(spark, root)
    run_concurrently(_monthly_tasks(store, run, sends, leads, invoices, as_of))
    store.publish(run)
    define_views(spark, store, run, MONTHLY_TABLES, own_schema(root))
    return store.counts(run, MONTHLY_TABLES)


class FileLedger:
    """Which feed files are loaded and where their cleaned rows are: one entry per load, written after its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self, feed: str) -> list[dict[str, list]]:
        return [json.loads(read_text(self.spark, path)) for path in list_files_all(self.spark, f"{self.root}/loaded/{feed}")]

    def loads(self, feed: str) -> dict[str, list]:
        """Path of each loaded file -> size, modification time and folder of its rows; the latest load of a file counts."""
        return functools.reduce(operator.or_, self._entries(feed), {})

    def rows(self, feed: str) -> str:
        """The path pattern of all rows that count; it names single files only in loads of which a part was replaced."""
        current, parts = {rows for _, _, rows in self.loads(feed).values()}, []
        for entry in self._entries(feed):
            stored = {rows for _, _, rows in entry.values()}
            parts += sorted(stored & current) if stored - current else [f"{min(stored).split('/')[0]}/feed_file=*"]
        if not parts:
            raise FileNotFoundError(f"no files of {feed} were loaded")
        return f"{self.root}/clean/{feed}/{{{','.join(parts)}}}"

    def record(self, feed: str, files: dict[str, list]) -> None:
        write_text(self.spark, f"{self.root}/loaded/{feed}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", json.dumps(files))


def _file_digest(uri: Column) -> Column:
    """A folder name for the rows of a file; local files are written with one slash or with three."""
    return F.substring(F.sha2(F.regexp_replace(uri, "^file:/+", "/"), 256), 1, 32)


def _store_by_file(spark: SparkSession, cleaned: DataFrame, files: list[str], target: str) -> dict[str, str]:
    """Write the cleaned rows of ``files`` under ``target``, those of each file in a folder of its own; returns the folders."""
    cleaned.withColumn("feed_file", _file_digest(F.input_file_name())).write.partitionBy("feed_file").parquet(target)
    uris = spark.createDataFrame([(path, _jvm_path(spark, path)[1].toUri().toString()) for path in files], "path string, uri string")
    folders = {r.path: f"feed_file={r.name}" for r in uris.select("path", _file_digest(F.col("uri")).alias("name")).collect()}
    fs, written = _jvm_path(spark, target)
    found = {st.getPath().getName() for st in fs.listStatus(written) if st.isDirectory()}
    if found - set(folders.values()):
        raise ValueError(f"{target}: rows that belong to none of the files read")
    if set(folders.values()) - found:  # files without rows share a folder that holds the columns alone
        cleaned.limit(0).write.parquet(f"{target}/feed_file=none")
    return {path: name if name in found else "feed_file=none" for path, name in folders.items()}


def load_new_files(spark: SparkSession, ledger: FileLedger, feed: str, folder: str, reader, cleaner) -> str:
    """Clean the feed files not loaded yet in one job; returns the path pattern of all cleaned rows of the feed.

    A file is known by its path. One whose size or modification time has
    changed was written anew: it alone is loaded again, and its new rows take
    the place of the old ones. The rows of a file that is gone stay.
    """
    loaded = ledger.loads(feed)
    new = {path: [size, changed] for path, size, changed in list_files(spark, folder)
           if loaded.get(path, [])[:2] != [size, changed]}
    if new:
        load = f"load-{uuid.uuid4().hex}"
        folders = _store_by_file(spark, cleaner(reader(spark, sorted(new))), sorted(new), f"{ledger.root}/clean/{feed}/{load}")
        ledger.record(feed, {path: [*state, f"{load}/{folders[path]}"] for path, state in new.items()})
    return ledger.rows(feed)


def incremental_refresh(spark: SparkSession, sends_dir: str, leads_dir: str, invoices_dir: str,
                        root: str, as_of: str | _dt.date | None = None) -> DataFrame:
    """Load each new feed file once, then bring every stored table up to date.

    The new files of a feed, in partition folders too, are cleaned in one job
    into a folder of their own and then recorded in the ledger together, so a
    stop loses nothing and loads nothing twice. A file that was written anew
    replaces its own rows only. When any file is new, the reports are rebuilt
    and published as a run whose cleaned tables are the rows of all files so
    far, in place; the result equals a full rebuild over all files. With no new files the published tables stay as they are.
    """
    as_of = as_of or _dt.date.today().isoformat()
    ledger, store = FileLedger(spark, root), RunStore(spark, root)
    feeds = {SENDS: (sends_dir, read_sends, clean_sends), LEADS: (leads_dir, read_leads, clean_leads),
             INVOICES: (invoices_dir, read_invoices, clean_invoices)}
    rows = {feed: load_new_files(spark, ledger, feed, *source) for feed, source in feeds.items()}
    run = "inc-" + hashlib.sha256(json.dumps([rows, str(as_of)]).encode()).hexdigest()[:24]
    if store.current() != run:
        build_reports(store, run, *[store.adopt(run, table, rows[feed])
                                    for table, feed in zip(CLEANED_TABLES, feeds)], as_of)
        store.publish(run)
    define_views(spark, store, run, ALL_TABLES, own_schema(root))
    return store.counts(run, ALL_TABLES)


def reconcile_reports(performance: DataFrame, aging: DataFrame, kpis: DataFrame, monthly_aging: DataFrame,
                      financial: DataFrame) -> DataFrame:
    """Total leads, sales and revenue of the five reports that carry them, one row per report.

    For the financial summary the totals are the ``Total_Value`` of its Lead,
    Sale and Revenue metric rows. A report without rows gives NULL totals.
    """
    def totals(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.sum("Lead").cast("double").alias("total_lead"),
                      F.sum("Sale").cast("double").alias("total_sale"),
                      money_sum(F.col("Revenue")).alias("total_revenue")) \
            .select(F.lit(name).alias("report_name"), "total_lead", "total_sale", "total_revenue")

    fin = financial.agg(*[
        money_sum(F.when(F.col("Metric") == m, F.col("Total_Value"))).alias(f"total_{m.lower()}")
        for m in ("Lead", "Sale", "Revenue")
    ]).select(F.lit("monthly_financial_summary").alias("report_name"), "total_lead", "total_sale",
              "total_revenue")
    out = totals("campaign_performance", performance)
    for name, df in (("campaign_aging", aging), ("monthly_channel_kpis", kpis), ("monthly_aging", monthly_aging)):
        out = out.unionByName(totals(name, df))
    return out.unionByName(fin)
