"""Data checks on core tables.

A check returns its violations as a DataFrame and passes when there are none.
Violations stay distributed; reports bring only counts to the driver.

- ``check_not_null``: rows where a column is NULL.
- ``check_unique``: each non-NULL value held by more than one row, with its count.
- ``check_relationships``: child rows whose non-NULL key has no parent.
- ``check_report``: the declared checks of the warehouse, one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL (one violation per row)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Values of ``column`` held by more than one row: ``unique_field``, ``n_records``.

    NULLs are ignored. ``where`` scopes the check to matching rows first. The
    values are shuffled before they are counted: nearly all of them differ, so
    counting them in each task first would hold its whole input in memory and
    save no row.
    """
    scoped = df if where is None else df.where(where)
    return (
        scoped.where(F.col(column).isNotNull())
        .select(F.col(column).alias("unique_field"))
        .repartition("unique_field")
        .groupBy("unique_field")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.field`` value.

    The parent keys are deduplicated before the anti join, so a parent with
    repeated keys neither multiplies nor hides violations.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def count_not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL counts of several columns in one pass: ``column_name``, ``failures``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # "unique", "not_null" or "relationships"
    where: str | None = None
    parent: str | None = None
    field: str | None = None


# The declared checks of the core tables, in declaration order.
DECLARED_CHECKS = (
    Check("d_driver", "driver_ref", "unique"),
    Check("d_driver", "driver_ref", "not_null"),
    Check("d_circuit", "circuit_ref", "unique"),
    Check("d_circuit", "circuit_ref", "not_null"),
    Check("d_constructor", "constructor_ref", "unique"),
    Check("d_constructor", "constructor_ref", "not_null"),
    Check("d_season", "season", "unique"),
    Check("d_season", "season", "not_null"),
    Check("d_race", "race_ref", "unique"),
    Check("d_race", "race_ref", "not_null"),
    Check("d_race", "race_date", "not_null"),
    Check("f_lap", "lap_ref", "unique"),
    Check("f_lap", "lap_ref", "not_null"),
    Check("f_lap", "race_date", "not_null"),
    Check("f_lap", "race_ref", "not_null"),
    Check("f_lap", "driver_ref", "not_null"),
    Check("f_lap", "lap_number", "not_null"),
    Check("f_pitstop", "pitstop_ref", "unique"),
    Check("f_pitstop", "pitstop_ref", "not_null"),
    Check("f_pitstop", "race_date", "not_null"),
    Check("f_pitstop", "race_ref", "not_null"),
    Check("f_pitstop", "driver_ref", "not_null"),
    Check("f_pitstop", "pitstop_number", "not_null"),
    Check("f_result", "result_ref", "unique", where="race_date >= DATE'2000-01-01'"),
    Check("f_result", "result_ref", "not_null"),
    Check("f_result", "race_date", "not_null"),
    Check("f_result", "race_ref", "not_null"),
    Check("f_result", "circuit_ref", "not_null"),
    Check("f_result", "driver_ref", "not_null"),
    Check("f_result", "constructor_ref", "not_null"),
    Check("f_result", "circuit_ref", "relationships", parent="d_circuit", field="circuit_ref"),
    Check("f_result", "driver_ref", "relationships", parent="d_driver", field="driver_ref"),
    Check("f_result", "constructor_ref", "relationships", parent="d_constructor", field="constructor_ref"),
)


def checks_of(table: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.table == table]


def columns_checked(table: str) -> list[str]:
    """The columns that the checks of a table read."""
    return list(dict.fromkeys(c.column for c in checks_of(table)))


def _failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, column_name, check_name, failures) for a unique or relationship check."""
    df = tables[check.table]
    if check.kind == "unique":
        violations = check_unique(df, check.column, check.where)
    else:
        violations = check_relationships(df, check.column, tables[check.parent], check.field)
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        "failures",
    )


def check_report(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Run ``checks`` over ``tables``: table_name, column_name, check_name, failures, passed.

    All not-null checks of one table share a single scan; each unique or
    relationship check is one aggregation. Only the counts leave the executors.
    """
    parts = []
    tables_in_order = list(dict.fromkeys(c.table for c in checks))
    for table in tables_in_order:
        mine = [c for c in checks if c.table == table]
        nn = [c.column for c in mine if c.kind == "not_null"]
        if nn:
            parts.append(
                count_not_null_failures(tables[table], nn).select(
                    F.lit(table).alias("table_name"),
                    "column_name",
                    F.lit("not_null").alias("check_name"),
                    "failures",
                )
            )
        parts.extend(_failures(c, tables) for c in mine if c.kind != "not_null")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )
