"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept, with the columns of
the ``documents`` table, and every stage but the last returns those columns.
Stages are written to Parquet in the session's shared work folder, so each one
reads stored rows and a lost executor costs only tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.lines import drop_shared_lines
from tagfunnel.llm.near_duplicates import near_duplicates
from tagfunnel.llm.packing import pack_documents
from tagfunnel.llm.quality import learn_quality, text_quality
from tagfunnel.llm.secrets import redact_secrets
from tagfunnel.llm.tables import read_table, stored


def _with_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with ``change`` applied to ``doc_id`` and ``text``, and ``n_chars`` counted anew.

    All other columns travel in one struct, so none of them can clash with a column that ``change`` adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    changed = change(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    columns = {c: F.col("others")[c] for c in others} | {c: F.col(c) for c in ("doc_id", "text")}
    if "n_chars" in others:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[columns[c].alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the ``labels`` table."""
    net = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(text_quality(F.col("text"), net) >= 0.5)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but the last of them."""
    return _with_texts(docs, drop_shared_lines)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (two-word shingles, similarity 0.8 or more).

    Rows with the same ``doc_id`` are one document, and rows without one stay.
    """
    copies = near_duplicates(docs, words=2).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a marker."""
    return _with_texts(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
