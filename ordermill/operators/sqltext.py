"""SQL statements (DuckDB dialect) stating what several queries return.

They are used to check the Spark jobs against an independent formulation over the
same tables; each file in `sql/` is named after the query it describes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str, **params) -> str:
    """The statement for query `name`, with its parameters filled in."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").format(**params)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
