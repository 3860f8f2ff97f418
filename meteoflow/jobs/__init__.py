"""Ready-to-run jobs over a folder of project tables.

Each job takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, reads what it needs with explicit schemas and
returns a DataFrame. Parameters have the defaults used by the project's
routine reports and can be overridden by keyword.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
