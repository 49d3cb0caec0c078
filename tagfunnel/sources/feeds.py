"""Readers for the raw feeds: sheet exports, the invoice export and the message log.

Sheet exports carry inferred types and are limited to a column range; the
invoice export is bound by position to a declared all-text schema, whatever
its header says. Parquet and CSV exports are both accepted; the format follows
the file extension unless given. Every reader takes one path or a list of files
of one format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEND_COLUMNS = 16
LEAD_COLUMNS = 21

# The invoice export's 28 columns, in sheet order (the spelling 'costomer' is the feed's own).
INVOICE_COLUMNS = (
    "Lead_Number", "lead_first_name", "lead_email", "lead_phone", "city_name", "created",
    "close_date", "lead_source", "marketing_source", "marketing_campaign", "marketing_adgroup",
    "marketing_medium", "marketing_term", "marketing_content", "lead_os_name",
    "Lead_Brand__brand_name", "Brands__brand_name", "model_number", "Lead_Statuses",
    "Lead_Sub_Statuses", "Invoice_number", "Invoice_costomer_number", "Invoice_brand_name",
    "Invoice_model_number", "Invoice_billing_amount", "Invoice_type", "Date_of_invoice",
    "Final_UTM_Campaign",
)

INVOICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INVOICE_COLUMNS])

# Declared schema of the message log; timestamps are wall-clock time without zone.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("UTM_Campaign_Name", T.StringType()),
    T.StructField("Recipient", T.StringType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("Template_Name", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("SENT", T.TimestampNTZType()),
    T.StructField("DELIVERED", T.TimestampNTZType()),
    T.StructField("READ", T.TimestampNTZType()),
    T.StructField("Logged_At", T.TimestampNTZType()),
])

# Table names of the four feeds and of the two lists that link them, inside a data folder.
SENDS = "campaign_sends"
LEADS = "crm_leads"
INVOICES = "invoice_lines"
MESSAGES = "message_log"
RECIPIENTS = "recipient_leads"
TEMPLATES = "template_catalog"


def _format_of(path: str | list[str], fmt: str | None) -> str:
    if fmt:
        return fmt
    first = path if isinstance(path, str) else path[0]
    return "csv" if first.rstrip("/").lower().endswith(".csv") else "parquet"


def feed_path(data_dir: str, table: str) -> str:
    """Path of a feed table stored as ``<table>.parquet`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_inferred_feed(spark: SparkSession, path: str | list[str], columns: int | None = None,
                       fmt: str | None = None) -> DataFrame:
    """Read a sheet export with inferred types, keeping its first ``columns`` columns."""
    kind = _format_of(path, fmt)
    if kind == "csv":
        df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    else:
        df = spark.read.format(kind).load(path)
    return df.select(df.columns[:columns]) if columns else df


def read_declared_feed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                       fmt: str | None = None) -> DataFrame:
    """Bind an export's columns by position to a declared schema; the header text is ignored.

    Extra trailing columns are dropped. For CSV the schema is applied by the
    reader; for columnar files each column is renamed and cast by its position.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        return spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)
    df = spark.read.format(kind).load(path)
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"{path}: {len(df.columns)} columns, {len(schema.fields)} declared")
    return df.select([
        F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def read_sends(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Raw send sheet: its first 16 columns."""
    return read_inferred_feed(spark, path, SEND_COLUMNS, fmt)


def read_leads(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Raw CRM lead export: its first 21 columns."""
    return read_inferred_feed(spark, path, LEAD_COLUMNS, fmt)


def read_invoices(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Raw invoice export bound by position to its 28 declared text columns."""
    return read_declared_feed(spark, path, INVOICE_SCHEMA, fmt)


def read_messages(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Message log with its declared schema; rows are kept as logged."""
    return read_declared_feed(spark, path, MESSAGE_SCHEMA, fmt)


class Feeds:
    """The raw feeds and linking lists of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, reader) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = reader(self.spark, feed_path(self.data_dir, name))
        return self._cache[name]

    @property
    def sends(self) -> DataFrame:
        return self._get(SENDS, read_sends)

    @property
    def leads(self) -> DataFrame:
        return self._get(LEADS, read_leads)

    @property
    def invoices(self) -> DataFrame:
        return self._get(INVOICES, read_invoices)

    @property
    def messages(self) -> DataFrame:
        return self._get(MESSAGES, read_messages)

    @property
    def recipients(self) -> DataFrame:
        """Links of masked recipients to leads, one row per export of a link."""
        return self._get(RECIPIENTS, read_inferred_feed)

    @property
    def templates(self) -> DataFrame:
        """Names of template ids, one row per export of a template."""
        return self._get(TEMPLATES, read_inferred_feed)
