"""DuckDB statements of what some jobs return, for checking the Spark jobs.

Each statement reads the raw feed tables (``claim_records``,
``payment_records``, ``premium_records``, ``claim_documents``) registered as
views under those names. The load rules are stated once, as common table
expressions in ``sql/loaded_tables.sql``, and each job's own SQL reads the
loaded tables by name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Full DuckDB statement for job ``name`` over the raw feed views."""
    loaded = (SQL_DIR / "loaded_tables.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {loaded}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "loaded_tables")
