"""Every query with reference SQL returns the same multiset of rows as DuckDB."""

import os

import pytest

from pitwall.plans import laps, publishing, quality, reference_sql, seasons, star
from tests.compare import diff_with_sql

QUERIES = {
    "load_metadata": publishing.run_load_metadata,
    "materialize_table": publishing.run_materialize_table,
    **{name: getattr(star, f"run_{name}") for name in [
        "stg_circuits", "stg_constructor_standings", "stg_constructors", "stg_driver_standings",
        "stg_drivers", "stg_lap_times", "stg_pit_stops", "stg_qualifying", "stg_races", "stg_results",
        "stg_seasons", "stg_status", "d_circuit", "d_constructor", "d_season", "d_race", "d_driver",
    ]},
    **{name: getattr(quality, f"run_{name}") for name in [
        "check_not_null", "check_unique",
        "raw_orphan_report", "raw_duplicate_report", "validate_staging_casts",
    ]},
    **{name: getattr(laps, f"run_{name}") for name in [
        "fastest_lap_per_race", "circuit_lap_record", "lap_delta_previous", "lap_gap_to_leader",
        "lap_time_trend", "pit_stints", "pitstop_summary_per_race", "qualifying_gap_to_pole",
        "pit_stop_time_loss", "circuit_overtaking_index", "qualifying_progression", "driver_race_summary",
    ]},
    **{name: getattr(seasons, f"run_{name}") for name in [
        "driver_season_summary", "season_driver_ranking", "constructor_season_summary",
        "top_winners_per_season", "grid_to_finish_gain", "teammate_head_to_head",
        "standings_reconciliation", "driver_age_at_debut", "race_calendar_rollup",
        "driver_points_progression", "constructor_reliability",
    ]},
}

SQL = reference_sql.all_queries()


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    diff = diff_with_sql(QUERIES[name](spark, folder), folder, SQL[name])
    assert diff is None, diff
