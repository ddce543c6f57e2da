"""End-to-end jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the landed tables as Parquet, and returns its result as a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql_names() -> list[str]:
    """Jobs that have DuckDB SQL stating their result (``<job>.sql`` beside the jobs)."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expected_sql(name: str) -> str:
    """DuckDB SQL over the landed tables (registered as views under their
    names) that returns what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()
