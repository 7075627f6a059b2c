"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each `sql/<name>.sql` file reads the project's tables as views under their own
names and computes the result of the job of the same name by brute force. Tests
run it next to the Spark job on small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
