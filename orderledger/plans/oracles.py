"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside the query's code (this folder for the batch
jobs, ``streaming`` for the streams) is DuckDB SQL over the tables registered
as views under their own names. Tests run both the Spark job and
the SQL and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}


ORACLE_SQL = load_sql()
