"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``<query>.sql`` file in this folder states one job's result in plain SQL
over the raw tables (registered as views under their table names).  Files that
read ``typed_panel`` (or ``typed_corrections``) get the typing CTE prepended,
written once in ``typed_panel.sql`` and expanded here.
"""

from __future__ import annotations

import re
from pathlib import Path

from panelkit.functions.cleaning import MISSING_TOKENS
from panelkit.sources.panel import NUMERIC_COLUMNS

HERE = Path(__file__).parent
_NUMBER = r"[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*"


def _number_sql(column: str) -> str:
    parsed = (f"CASE WHEN regexp_full_match({column}, '{_NUMBER}') "
              f"THEN try_cast(trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END")
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END AS {column}"


def typing_cte(source: str, name: str) -> str:
    text = (HERE / "typed_panel.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    text = text.replace("@TOKENS@", tokens).replace("@SOURCE@", source)
    text = text.replace("typed_panel AS (", f"{name} AS (", 1)
    for c in NUMERIC_COLUMNS:
        text = text.replace(f"@NUM:{c}@", _number_sql(c))
    return text


def corrections_cte() -> str:
    text = typing_cte("panel_corrections", "typed_corrections")
    return text.replace("  SELECT\n", "  SELECT delivery_id, delivered_at,\n", 1)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "typed_panel")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one job, typing CTEs included."""
    text = (HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines()
                     if not line.lstrip().startswith("--")).strip().rstrip(";")
    merged = re.search(r"\bmerged_panel\b", body)
    if merged:
        # The merged panel is stated once, in panel_upsert.sql.
        inner = "\n".join(line for line in (HERE / "panel_upsert.sql").read_text().splitlines() if not line.startswith("--"))
        merged_cte = f"merged_panel AS (\n{inner.strip().rstrip(';')}\n)"
        body = f"WITH {merged_cte},\n{body[5:]}" if body.upper().startswith("WITH ") else f"WITH {merged_cte}\n{body}"
    ctes = []
    if re.search(r"\btyped_panel\b", body):
        ctes.append(typing_cte("country_days", "typed_panel"))
    if re.search(r"\btyped_corrections\b", body):
        ctes.append(corrections_cte())
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
