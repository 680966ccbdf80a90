"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and runs
over views named after the raw tables. Tests run the Spark query and this SQL on the same tables and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


# Raw tables of a snapshot, as loaded.
RAW_TABLE_NAMES = (
    "circuits", "finish_status", "seasons", "constructors", "drivers", "races", "results", "qualifying",
    "driver_standings", "constructor_standings", "lap_times", "pit_stops",
)


def _load_metadata() -> str:
    counts = " UNION ALL ".join(f"SELECT '{t}' AS t, COUNT(*) AS n FROM {t}" for t in RAW_TABLE_NAMES)
    names = ", ".join(f"'{t}'" for t in RAW_TABLE_NAMES)
    return (
        f"WITH counts AS ({counts})\n"
        "SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,\n"
        "       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'\n"
        "            WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type, counts.n AS row_count\n"
        f"FROM information_schema.columns c JOIN counts ON counts.t = c.table_name WHERE c.table_name IN ({names})"
    )


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out["load_metadata"] = _load_metadata()
    out["materialize_table"] = "SELECT 'public' AS schema_name, 'd_driver' AS table_name, COUNT(*) AS row_count FROM drivers"
    return out
