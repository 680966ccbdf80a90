"""Driver ratings apart from the car against exact solutions."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.operators import effects
from pitwall.operators.effects import subject_effects
from pitwall.plans.driver_graphs import car_adjusted_driver_rating


def exactly(rows):
    """Entries, group and number of each driver by a dense solution, group by group."""
    group = {d: d for d, _, _ in rows}
    while True:
        low = {}
        for d, c, _ in rows:
            low[c] = min(low.get(c, group[d]), group[d])
        new = {d: min(low[c] for x, c, _ in rows if x == d) for d in group}
        if new == group:
            break
        group = new
    found = {}
    for g in set(group.values()):
        mine = [r for r in rows if group[r[0]] == g]
        drivers, cars = sorted({r[0] for r in mine}), sorted({r[1] for r in mine})
        a = np.zeros((len(mine), len(drivers) + len(cars)))
        for i, (d, c, _) in enumerate(mine):
            a[i, drivers.index(d)] = a[i, len(drivers) + cars.index(c)] = 1
        x = np.linalg.lstsq(a, np.array([r[2] for r in mine], float), rcond=None)[0]
        shift = np.mean([x[len(drivers) + cars.index(c)] for _, c, _ in mine])
        found |= {d: (sum(r[0] == d for r in mine), g, x[i] + shift) for i, d in enumerate(drivers)}
    return found


def check(spark, rows):
    frame = spark.createDataFrame([(d, *c, float(y)) for d, c, y in rows], "who bigint, team string, year int, place double").repartition(4)
    expected = exactly(rows)
    found = {r.who: (r.entries, r.linked_group, r.effect) for r in subject_effects(frame, "who", ["team", "year"], "place").collect()}
    assert found.keys() == expected.keys()
    for who, (entries, group, effect) in expected.items():
        assert found[who][:2] == (entries, group) and abs(found[who][2] - effect) < 1e-4, (who, found[who], expected[who])


def test_linked_and_separate_groups(spark):
    rng = random.Random(5)
    # Made-up careers: a group that chains through many cars, one of random pairs, and a driver who shares no car.
    chain = [(i, (f"t{j}", 1990), rng.randint(1, 20)) for i in range(10, 40) for j in (i, i + 1) for _ in range(rng.randint(1, 3))]
    mixed = [(rng.randint(50, 60), (f"m{rng.randint(0, 4)}", rng.randint(2000, 2002)), rng.randint(1, 20)) for _ in range(80)]
    alone = [(7, ("own", year), place) for year, place in ((1970, 3), (1970, 5), (1971, 10))]
    check(spark, chain + mixed + alone)


def test_driver_ratings(spark, small_folder):
    results, races = (spark.read.parquet(f"{small_folder}/{t}.parquet") for t in ("results", "races"))
    rows = results.join(races.select("raceid", "year"), "raceid").select("driverid", "constructorid", "year", "positionorder").collect()
    found = car_adjusted_driver_rating(results, races)
    assert found.columns == ["driverid", "entries", "linked_group", "rating"]
    expected = exactly([(r.driverid, (r.constructorid, r.year), r.positionorder) for r in rows])
    got = {r.driverid: (r.entries, r.linked_group, r.rating) for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[d][:2] == e[:2] and abs(got[d][2] - e[2]) < 1e-4 for d, e in expected.items())


def test_missing_values_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", 4.0), (1, None, 9.0), (None, "a", 9.0), (2, "a", None)], "who bigint, team string, place double")
    assert [tuple(r) for r in subject_effects(rows, "who", ["team"], "place").collect()] == [(1, 1, 1, 4.0)]
    assert subject_effects(rows.where(F.lit(False)), "who", ["team"], "place").count() == 0


def test_long_chains_take_few_steps(spark, monkeypatch):
    steps, pull = [], effects._pull
    monkeypatch.setattr(effects, "_pull", lambda *given: steps.append(1) or pull(*given))
    rng = random.Random(8)
    # Made-up careers: each driver links only two cars, so the first and the last are 150 links apart.
    check(spark, [(i, (f"t{j}", 1990), rng.randint(1, 20)) for i in range(150) for j in (i, i + 1)])
    assert len(steps) < 50
