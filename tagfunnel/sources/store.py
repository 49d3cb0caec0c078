"""Stored tables with atomic replacement, on any Hadoop-compatible file system.

A table is a folder of versions. Writing a table writes a new version folder
and then adds a small, time-ordered pointer file naming it, so readers see either the
old or the new table, never a half-written one, and a run never overwrites a
table that it is reading. Old versions are kept; nothing is deleted.

The root folder comes from the caller or from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession



def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file: written under a hidden name, then renamed into place."""
    fs, target = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    parent = target.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, target = _jvm_path(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _jvm_path(spark, path)
    return bool(fs.exists(target))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of the data files in a folder and its partition folders, or of one file."""
    fs, target = _jvm_path(spark, path)
    if not fs.exists(target):
        return []
    out, files, root = [], fs.listFiles(target, True), fs.resolvePath(target).toString()
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()
        inside = name.removeprefix(root).strip("/").split("/")
        if not any(part.startswith((".", "_")) for part in inside if "=" not in part):
            out.append((name, int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def list_files_all(spark: SparkSession, path: str) -> list[str]:
    """Sorted paths of the visible files directly in a folder, any name."""
    fs, target = _jvm_path(spark, path)
    if not fs.exists(target):
        return []
    return sorted(
        st.getPath().toString() for st in fs.listStatus(target)
        if st.isFile() and not st.getPath().getName().startswith(".")
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session; failing that, a
    checkpoint folder already set on the SparkContext is used, and failing
    both, the warehouse folder, which a cluster shares as well.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() \
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return "/".join([base.rstrip("/"), "tagfunnel", *parts])


class TableStore:
    """Named tables and views under one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointers(self, name: str) -> str:
        return f"{self.root}/{name}/_published"

    def current_path(self, name: str) -> str | None:
        pointers = list_files_all(self.spark, self._pointers(name))
        if not pointers:
            return None
        version = read_text(self.spark, pointers[-1])
        return f"{self.root}/{name}/{version.strip()}" if version else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write_version(self, name: str, df: DataFrame, version: str | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a version folder of ``name`` without publishing it."""
        version = version or f"v-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version

    def version_done(self, name: str, version: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}/{version}/_SUCCESS")

    def publish(self, name: str, version: str) -> None:
        """Make ``version`` the content readers see; earlier pointers stay as history."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_text(self.spark, f"{self._pointers(name)}/{stamp}", version)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new content of ``name`` and return the stored table."""
        version = self.write_version(name, df, partition_by=partition_by)
        self.publish(name, version)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        return self.spark.read.parquet(path)
