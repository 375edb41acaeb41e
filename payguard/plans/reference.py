"""Reference SQL for the queries, for checking the DataFrame plans.

The statements are plain SQL over the stored tables registered as views
under their own names (``landing_files``, ``payment_lines``,
``file_tracker``, ``dq_metrics``); they run in DuckDB. Most queries append
their final SELECT to the shared layer chain in ``sql/layers.sql``; files
starting with ``-- standalone`` are complete on their own.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_STANDALONE = "-- standalone"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if text.startswith(_STANDALONE):
        return text
    return (SQL_DIR / "layers.sql").read_text() + text


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "layers")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
