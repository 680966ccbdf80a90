"""Graph algorithms against brute force, and live-timing streams against batch results."""

import os

import numpy as np
import pytest

from pitwall.operators.graphs import connected_components, finishing_order_pagerank
from pitwall.streaming import live_timing


def brute_pagerank(rows, d=0.85):
    """PageRank by dense power iteration over explicit beaten-by edges."""
    nodes = sorted({drv for _, drv, p in rows if p is not None})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    races = {}
    for race, drv, p in rows:
        if p is not None:
            races.setdefault(race, []).append((drv, p))
    for entries in races.values():
        edges = {(a, b) for a, pa in entries for b, pb in entries if a != b and pa > pb}
        for a, b in edges:
            w[idx[a], idx[b]] += 1
    n = len(nodes)
    r = np.full(n, 1 / n)
    out = w.sum(1)
    for _ in range(5000):
        nr = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        nr += d * (w[out > 0] / out[out > 0, None]).T @ r[out > 0]
        if np.abs(nr - r).sum() < 1e-14:
            break
        r = nr
    return {nd: r[idx[nd]] for nd in nodes}


def test_pagerank_matches_brute_force(spark):
    # Made-up finishes: a shared drive (driver 3 twice in race 1), a tie, an
    # unclassified entry and a driver who only ever wins (no out-links).
    rows = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 3, 5), (1, 4, 4), (2, 2, 1), (2, 5, 2), (2, 1, 2),
            (2, 4, None), (3, 6, 1), (3, 5, 2), (3, 3, 3), (4, 6, 1)]
    df = spark.createDataFrame(rows, "raceid bigint, driverid bigint, position bigint")
    got = {r.driverid: r.score for r in finishing_order_pagerank(df).collect()}
    want = brute_pagerank(rows)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_connected_components(spark):
    # Made-up memberships: a chain 1-2-3 across groups, a pair 4-5, and 6 alone in its group.
    rows = [(1, "a", 1), (2, "a", 1), (2, "b", 2), (3, "b", 2), (5, "c", 1), (4, "c", 1), (6, "d", 3), (3, "e", 9)]
    df = spark.createDataFrame(rows, "driverid bigint, team string, season bigint")
    got = {r.driverid: r.component for r in connected_components(df, "driverid", ["team", "season"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def _deliver(spark, df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_race_state_stream_resumes_without_double_counting(spark, scratch):
    schema = "raceid bigint, driverid bigint, lap bigint, position bigint, time string, milliseconds bigint"
    # Made-up laps; the second delivery repeats a lap of the first and brings a late lap of race 1.
    first = [(1, 1, 1, 2, "1:30.000", 90000), (1, 1, 2, 1, "1:29.000", 89000), (2, 1, 1, 1, "1:40.000", 100000)]
    second = [(1, 1, 2, 1, "1:29.000", 89000), (2, 2, 1, 2, "1:41.000", 101000), (1, 1, 3, 3, "1:35.000", 95000)]
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("source", "sink", "ckpt"))
    os.makedirs(source)
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    live_timing.race_state_job(spark, source, sink, ckpt)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(source)
    log = live_timing.race_state_job(spark, source, sink, ckpt)
    got = {(r.raceid, r.driverid): (r.laps_completed, r.total_ms, r.best_lap_ms, r.last_position) for r in log.current().collect()}
    assert got == {(1, 1): (3, 274000, 89000, 3), (2, 1): (1, 100000, 100000, 1), (2, 2): (1, 101000, 101000, 2)}


def test_dedup_sink_and_pit_windows(spark, scratch):
    laps_schema = "raceid bigint, driverid bigint, lap bigint, position bigint, time string, milliseconds bigint"
    lap = (1, 1, 1, 1, "1:30.000", 90000)
    source = os.path.join(scratch, "laps")
    spark.createDataFrame([lap, lap], laps_schema).coalesce(1).write.parquet(source)
    live_timing.dedup_laps_job(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "c1"))
    spark.createDataFrame([lap, (1, 1, 2, 1, "1:31.000", 91000)], laps_schema).coalesce(1).write.mode("append").parquet(source)
    out = live_timing.dedup_laps_job(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "c1"))
    assert sorted(r.lap for r in out.collect()) == [1, 2]

    stops_schema = "raceid bigint, driverid bigint, stop bigint, lap bigint, time string, duration string, milliseconds bigint"
    stops = [(1, 1, 1, 10, "14:00:00", "22.1", 22100), (1, 2, 1, 11, "14:01:00", "23.0", 23000),
             (1, 2, 1, 11, "14:01:00", "23.0", 23000), (1, 1, 2, 20, "14:20:00", "21.0", 21000)]
    psrc = os.path.join(scratch, "stops")
    spark.createDataFrame(stops, stops_schema).coalesce(1).write.parquet(psrc)
    log = live_timing.pit_windows_job(spark, psrc, os.path.join(scratch, "pout"), os.path.join(scratch, "c2"))
    got = {(r.raceid, r.window_start_lap): (r.stops, r.drivers) for r in log.current().collect()}
    assert got == {(1, 1): (1, 1), (1, 11): (2, 2)}


def test_laps_seen_before_are_looked_up_in_the_stored_table(spark, scratch):
    schema = "raceid bigint, driverid bigint, lap bigint, position bigint, time string, milliseconds bigint"
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("seen-source", "seen-sink", "seen-ckpt"))
    # Made-up laps; later deliveries repeat laps of the first, one of them without a race.
    old, unknown, late = (5, 1, 1, 1, "1:30.000", 90000), (None, 1, 1, 1, "1:31.000", 91000), (2, 1, None, 1, None, None)
    for rows in ([old, old, unknown], [unknown, late], [old, late, (9, 1, 1, 1, "1:32.000", 92000)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        out = live_timing.dedup_laps_job(spark, source, sink, ckpt)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([old, unknown, late, (9, 1, 1, 1, "1:32.000", 92000)], key=str)
    assert out.columns == [c.split()[0] for c in schema.split(", ")]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_teammate_components_match_union_find(spark, odd_folder):
    from pitwall.plans import driver_graphs
    from tests.compare import duckdb_rows

    _, rows = duckdb_rows(odd_folder, """
        SELECT r.driverid, r.constructorid, ra.year FROM results r JOIN races ra ON ra.raceid = r.raceid
        WHERE r.driverid IS NOT NULL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for driver, team, season in rows:
        find(driver)
        if team is None:
            continue
        other = first_in_group.setdefault((team, season), driver)
        a, b = find(other), find(driver)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    want = {d: min(group) for group in members.values() for d in group}
    got = {r.driverid: r.component for r in driver_graphs.run_teammate_components(spark, odd_folder).collect()}
    assert got == want


def test_ranks_settle_in_few_rounds(spark):
    from pitwall.operators.graphs import finishing_order_pagerank

    entries = spark.sql("SELECT r.id AS raceid, d.id AS driverid, 1 + (d.id * (r.id + 3)) % 11 AS position FROM range(8) r, range(11) d")
    scores = finishing_order_pagerank(entries, max_rounds=60).collect()
    assert len(scores) == 11 and abs(sum(r.score for r in scores) - 1) < 1e-9
