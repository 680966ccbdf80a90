"""Approximate queries stay within their stated error of the exact answers."""

import os

import pytest

from pitwall.plans import laps, seasons
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_drivers(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {r.season: r.approx_drivers for r in seasons.run_approx_distinct_drivers_per_season(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """
        SELECT ra.year, COUNT(DISTINCT r.driverid) FROM results r JOIN races ra ON ra.raceid = r.raceid
        WHERE r.driverid IS NOT NULL GROUP BY ra.year""")
    exact = dict(rows)
    assert set(got) == set(exact)
    for season, n in exact.items():
        if n <= 100:
            assert got[season] == n
        else:
            assert abs(got[season] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_lap_quantiles_rank_error(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {r.circuitid: r for r in laps.run_approx_lap_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """
        WITH l AS (SELECT DISTINCT * FROM lap_times)
        SELECT ra.circuitid, list(l.milliseconds ORDER BY l.milliseconds) FROM l JOIN races ra ON ra.raceid = l.raceid
        GROUP BY ra.circuitid""")
    assert set(got) == {c for c, _ in rows}
    for circuit, values in rows:
        n = len(values)
        row = got[circuit]
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(r - q * n) for r in positions) <= 0.01 * n
