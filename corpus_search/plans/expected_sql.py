"""DuckDB statements that state independently what some jobs must return.

They read the same Parquet tables registered as views under their table names and are used
only to check the Spark jobs. A statement file whose first line is ``-- uses: <name>`` is run
after the common table expressions in ``<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        prefix = expected_sql(first.split(":", 1)[1].strip())
        body = "\n".join(text.splitlines()[1:])
        return f"{prefix}\n{body}"
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_prefix"))
