"""Check queries over the star schema and raw-data quality reports.

``run_check_*`` build the core tables from a folder of raw tables and apply
one check. The raw reports look at the raw tables before any build:
orphan foreign ids, repeated rows and keys, and values that staging casts
would reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import conversion_sql, quoted
from pitwall.operators import checks
from pitwall.plans import staging
from pitwall.plans.star import CORE_TABLES, StarSchema
from pitwall.session import cut_lineage
from pitwall.sources.raw import RAW_TABLES, read_raw

F_LAP_NOT_NULL = ["lap_ref", "race_date", "race_ref", "driver_ref", "lap_number"]

RESULT_RELATIONSHIPS = (
    ("circuit_ref", "d_circuit", "circuit_ref"),
    ("driver_ref", "d_driver", "driver_ref"),
    ("constructor_ref", "d_constructor", "constructor_ref"),
)


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of the lap fact."""
    f_lap = StarSchema.from_folder(spark, folder).f_lap
    return checks.count_not_null_failures(f_lap, F_LAP_NOT_NULL)


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lap keys of the lap fact, with their counts."""
    return checks.check_unique(StarSchema.from_folder(spark, folder).f_lap, "lap_ref")


def run_check_unique_where(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated result keys among results of races from 2000-01-01 on."""
    f_result = StarSchema.from_folder(spark, folder).f_result
    return checks.check_unique(f_result, "result_ref", F.col("race_date") >= F.lit("2000-01-01").cast("date"))


def run_check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Result-fact rows whose circuit, driver or constructor ref has no dimension row.

    The fact is built once, with the three refs only, and written; each ref is then compared with its dimension.
    """
    star = StarSchema.from_folder(spark, folder)
    refs = cut_lineage(star.f_result.select(*[col for col, _, _ in RESULT_RELATIONSHIPS]), "result-refs")
    parts = [
        checks.check_relationships(refs.select(col), col, star.table(parent), field)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(col).alias("column_name"), F.lit(parent).alias("parent"), "failures")
        for col, parent, field in RESULT_RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, parts)


def run_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All declared checks over core tables built from a folder of raw tables.

    Each fact is built once and written with the columns that its checks
    read; the small dimensions stay lazy.
    """
    star = StarSchema.from_folder(spark, folder)
    tables = {name: star.table(name) for name in CORE_TABLES}
    for name in ("f_lap", "f_pitstop", "f_result"):
        tables[name] = cut_lineage(tables[name].select(*checks.columns_checked(name)), name)
    return checks.check_report(tables)


# Foreign id references between raw tables: (child, column, parent, parent id column).
RAW_REFERENCES = (
    ("races", "circuitid", "circuits", "circuitid"),
    ("races", "year", "seasons", "year"),
    ("results", "raceid", "races", "raceid"),
    ("results", "driverid", "drivers", "driverid"),
    ("results", "constructorid", "constructors", "constructorid"),
    ("results", "statusid", "finish_status", "statusid"),
    ("qualifying", "raceid", "races", "raceid"),
    ("qualifying", "driverid", "drivers", "driverid"),
    ("qualifying", "constructorid", "constructors", "constructorid"),
    ("driver_standings", "raceid", "races", "raceid"),
    ("driver_standings", "driverid", "drivers", "driverid"),
    ("constructor_standings", "raceid", "races", "raceid"),
    ("constructor_standings", "constructorid", "constructors", "constructorid"),
    ("lap_times", "raceid", "races", "raceid"),
    ("lap_times", "driverid", "drivers", "driverid"),
    ("pit_stops", "raceid", "races", "raceid"),
    ("pit_stops", "driverid", "drivers", "driverid"),
)

# Natural keys of raw tables; tables not listed use their first column.
RAW_NATURAL_KEYS = {
    "results": ("raceid", "driverid"),
    "lap_times": ("raceid", "driverid", "lap"),
    "pit_stops": ("raceid", "driverid", "stop"),
}


def raw_orphan_report(raw) -> DataFrame:
    """Per id reference: child rows (repeats counted) whose non-NULL id has no parent row.

    References to the same parent id column share one anti join: each child
    is pre-aggregated to (reference, id, rows) before the shuffle, so a hot
    id such as a driver entered in every race is one row per task, and the
    parent's keys are scanned once per parent rather than once per child.
    """
    spark = raw["races"].sparkSession
    parents = list(dict.fromkeys((p, f) for _, _, p, f in RAW_REFERENCES))
    parts = []
    for parent, field in parents:
        refs = [(c, col) for c, col, p, f in RAW_REFERENCES if (p, f) == (parent, field)]
        ids = reduce(DataFrame.unionByName, [
            raw[c].where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_id"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .select(F.lit(c).alias("table_name"), F.lit(col).alias("column_name"), "_id", "_rows")
            for c, col in refs
        ])
        orphans = checks.check_relationships(ids, "_id", raw[parent], field)
        parts.append(orphans.groupBy("table_name", "column_name").agg(F.sum("_rows").alias("orphan_rows")))
    found = reduce(DataFrame.unionByName, parts)
    every = spark.createDataFrame(
        [(c, col, p) for c, col, p, _ in RAW_REFERENCES], "table_name string, column_name string, parent_table string"
    )
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "parent_table",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def raw_duplicate_report(raw, tables=RAW_TABLES) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL) and natural keys held by several rows.

    A key with a NULL part is ignored.
    """
    parts = []
    for name in tables:
        df = raw[name]
        key = list(RAW_NATURAL_KEYS.get(name, (df.columns[0],)))
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        parts.append(
            df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy(*key).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            .agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"), F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
                F.count_if(keyed & (F.col("_rows") > 1)).alias("repeated_keys"),
            )
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "repeated_keys")
        )
    return reduce(DataFrame.unionByName, parts)


STAGED_RAW_MODELS = tuple(m for m in staging.STAGING_MODELS if staging.STAGING[m][0] in RAW_TABLES)


def validate_staging_casts(raw, models=STAGED_RAW_MODELS) -> DataFrame:
    """Per converted raw column: how many non-NULL values the staging conversion would reject.

    One aggregation per raw table counts all of its converted columns in a
    single scan, before any build is attempted.
    """
    parts = []
    for model in models:
        table, _ = staging.STAGING[model]
        df = raw[table]
        pairs = staging.converted_columns(model, df.schema)
        if not pairs:
            continue
        aggs = [
            F.count_if(
                F.col(quoted(src)).isNotNull() & F.expr(conversion_sql(quoted(src), raw_type, target)).isNull()
            ).alias(f"bad_{i}")
            for i, (src, raw_type, target) in enumerate(pairs)
        ]
        counts = df.agg(*aggs)
        stack = ", ".join(
            f"'{src}', '{'interval day to second' if target == 'time' else target}', bad_{i}"
            for i, (src, _, target) in enumerate(pairs)
        )
        parts.append(
            counts.selectExpr(f"stack({len(pairs)}, {stack}) AS (column_name, target_type, bad_values)")
            .select(F.lit(table).alias("table_name"), "column_name", "target_type",
                    F.col("bad_values").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, parts)


def run_raw_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan foreign ids between the raw tables of a folder."""
    return raw_orphan_report(read_raw(spark, folder))


def run_raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and natural keys of the raw tables of a folder."""
    return raw_duplicate_report(read_raw(spark, folder))


def run_validate_staging_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that the staging conversions would reject, per table and column."""
    return validate_staging_casts(read_raw(spark, folder))
