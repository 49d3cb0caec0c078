"""Reference SQL for DuckDB, one file per query, used to test the Spark queries.

Each query file under ``sql/`` is a ``WITH`` query over the raw feed tables
(``campaign_sends``, ``crm_leads``, ``invoice_lines``, ``message_log``) and the lists that link them. The
shared ``feeds_prelude.sql`` holds the cleaned feeds and the campaign rollup
as common table expressions and is spliced in front of each query's own; a
``{{name}}`` in a file stands for the statement of query ``name``, used as a
nested common table expression.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "feeds_prelude"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _body(name: str) -> str:
    """A query's own statement, with ``{{other}}`` replaced by the statement of query ``other``."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _body(m.group(1)), text)


def reference_query(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _body(name)
    if "-- standalone" in (SQL_DIR / f"{name}.sql").read_text():
        return body
    prelude = _strip_comments((SQL_DIR / f"{PRELUDE}.sql").read_text())
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}
