"""Spark session settings suited to the reports.

Adaptive execution is on so that joins against the campaign rollup become
broadcast joins only when the rollup's measured size allows, skewed campaign
keys are split, and shuffle partitions are coalesced to the data actually
produced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tagfunnel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
