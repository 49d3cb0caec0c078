"""Turning metric columns into rows, keeping NULL values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_rows(df: DataFrame, keep: Sequence[str], rows: Sequence[dict[str, Column]]) -> DataFrame:
    """One output row per input row and entry of ``rows``, via ``inline(array(struct))``.

    Each entry maps output column names to expressions over the input row.
    Unlike SQL ``UNPIVOT``, a NULL value keeps its row. The generator runs in
    the same stage as its input, so no shuffle is added.
    """
    names = list(rows[0].keys())
    structs = [F.struct(*[r[n].alias(n) for n in names]) for r in rows]
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(*structs)))


def funnel_stages(df: DataFrame, keep: Sequence[str],
                  stages: Sequence[tuple[str, str]]) -> DataFrame:
    """Six-stage style funnel: (stage name, value column) in stage order, 1-based."""
    rows = [
        {"Stage": F.lit(name), "Value": F.col(col).cast("long"), "Stage_Order": F.lit(i + 1)}
        for i, (name, col) in enumerate(stages)
    ]
    return stack_rows(df, keep, rows)
