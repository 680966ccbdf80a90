"""Splits a measured value into the shares of two linked parties, such as driver and car, by distributed least squares.

Every row links one *subject* and one *setting*; each gets a number such that the sum over all rows of
(value - subject's number - setting's number) squared is smallest. For given settings the best subjects are plain means,
so only the settings' numbers are searched, by conjugate gradients. Each step is one pass over the links, which lie on
shared storage with one row per subject. Subjects may be any number and stay distributed. The settings' numbers are a
vector on the Spark driver, like the coefficients of a linear model: 8 bytes for each setting.

Where settings hang together by long chains of subjects, plain steps carry what one end tells the other by a single link
each. So every step is first solved exactly on the strongest links that join all settings without a circle, a forest
with one link for each setting at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.graphs import connected_components
from pitwall.session import cut_lineage

#: The search ends when the error of the equations has shrunk to this share.
PRECISION = 1e-9


def _pull(links: DataFrame, numbers: np.ndarray) -> np.ndarray:
    """For each setting the sum, over its rows, of its number less the mean number of the row's subject."""
    shared = links.sparkSession.sparkContext.broadcast(numbers)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value))
        for batch in batches:
            settings, rows = (batch.column(name).flatten().to_numpy() for name in ("settings", "rows"))
            subject = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("settings").offsets.to_numpy()))
            own = shared.value[settings]
            means = np.bincount(subject, rows * own) / np.bincount(subject, rows)
            total += np.bincount(settings, rows * (own - means[subject]), len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["setting", "pull"])

    pulled = links.select("settings", "rows").mapInArrow(add_up, "setting bigint, pull double").groupBy("setting").agg(F.sum("pull").alias("pull")).toPandas()
    shared.destroy()
    result = np.zeros(len(numbers))
    result[pulled["setting"]] = pulled["pull"]
    return result


class _Forest:
    """The strongest links between settings that join all who are linked at all, without a circle."""

    def __init__(self, links: DataFrame, count: int):
        spark = links.sparkSession
        # Each subject links its settings to the one where it has most rows, which takes fewer links than all pairs.
        entries = F.arrays_zip("rows", "settings")
        shares = links.select(F.array_max(entries).alias("hub"), F.aggregate("rows", F.lit(0.0), lambda a, b: a + b).alias("all"), F.explode(entries).alias("one"))
        ends = [F.least("one.settings", "hub.settings").alias("a"), F.greatest("one.settings", "hub.settings").alias("b")]
        weights = shares.where("one.settings != hub.settings").groupBy(*ends).agg(F.sum(F.col("one.rows") * F.col("hub.rows") / F.col("all")).alias("weight"))
        edges = cut_lineage(weights, "setting-links")

        # Each round joins every group of settings to another by its strongest link, which at least halves the groups.
        self.group = np.arange(count)
        joined: list[list[tuple[int, float]]] = [[] for _ in range(count)]
        while True:
            known = spark.createDataFrame(list(enumerate(self.group.tolist())), "setting int, found int")
            ends = [F.broadcast(known.select(F.col("setting").alias(end), F.col("found").alias(f"group_{end}"))) for end in "ab"]
            between = edges.join(ends[0], "a").join(ends[1], "b").where("group_a != group_b")
            best = between.select(F.explode(F.array("group_a", "group_b")).alias("side"), F.struct("weight", "a", "b").alias("edge")).groupBy("side").agg(F.max("edge").alias("edge"))
            chosen = sorted({tuple(row.edge) for row in best.collect()}, reverse=True)
            if not chosen:
                break
            above = list(range(count))

            def top(group: int) -> int:
                while above[group] != group:
                    above[group] = group = above[above[group]]
                return group

            for weight, a, b in chosen:
                one, other = top(self.group[a]), top(self.group[b])
                if one != other:
                    above[one] = other
                    joined[a].append((b, weight))
                    joined[b].append((a, weight))
            self.group = np.array([top(group) for group in self.group], int)
        self.sizes = np.bincount(self.group, minlength=count)[self.group]
        self.levels = self._levels(joined)

    def _levels(self, joined: list[list[tuple[int, float]]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Settings by their distance from the first of their group, each with the next one on the way there and the link's weight."""
        level = [(int(first), -1, 0.0) for first in np.unique(self.group, return_index=True)[1]]
        levels = []
        while level := [(near, setting, weight) for setting, before, _ in level for near, weight in joined[setting] if near != before]:
            settings, nearer, weights = zip(*level)
            levels.append((np.array(settings), np.array(nearer), np.array(weights)))
        return levels

    def level_out(self, numbers: np.ndarray) -> np.ndarray:
        """Numbers less their mean in each group."""
        return numbers - np.bincount(self.group, numbers, len(numbers))[self.group] / self.sizes

    def solve(self, wanted: np.ndarray) -> np.ndarray:
        """The settings' numbers whose pull would be ``wanted`` if there were no other links."""
        flow, numbers = self.level_out(wanted), np.zeros(len(wanted))
        for settings, nearer, _ in reversed(self.levels):
            np.add.at(flow, nearer, flow[settings])
        for settings, nearer, weights in self.levels:
            numbers[settings] = numbers[nearer] + flow[settings] / weights
        return self.level_out(numbers)


def _solve(links: DataFrame, wanted: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The settings' numbers whose pull is ``wanted``; ``rows`` counts each setting's rows."""
    forest = _Forest(links, len(wanted))
    numbers, left = np.zeros(len(wanted)), forest.level_out(wanted)
    step = forest.solve(left) + left / rows
    error = first = left @ step
    while error > PRECISION**2 * first:
        pull = _pull(links, step)
        length = error / (step @ pull)
        numbers += length * step
        left -= length * pull
        towards = forest.solve(left) + left / rows
        before, error = error, left @ towards
        step = towards + error / before * step
    return numbers


def subject_effects(rows: DataFrame, subject: str, setting: list[str], value: str) -> DataFrame:
    """Each subject's number: ``<subject>, entries, linked_group, effect``.

    ``entries`` counts its rows. Links chain into groups, named by their smallest subject; numbers compare only within
    one. They are shifted so that the settings' numbers average 0 over a group's rows, so a subject that shares no
    setting with another has its mean value. Rows without a subject, a value or part of the setting are left out.
    """
    known = rows.dropna(subset=[subject, *setting, value])
    pairs = cut_lineage(known.groupBy(subject, *setting).agg(F.count("*").alias("_rows"), F.sum(F.col(value).cast("double")).alias("_sum")), "links")
    settings = pairs.groupBy(*setting).agg(F.sum("_rows").alias("_all")).orderBy(*setting).toPandas()
    places = rows.sparkSession.createDataFrame(
        [(*key, i) for i, key in enumerate(settings[setting].itertuples(index=False, name=None))],
        ", ".join(f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in setting) + ", _setting int")
    pairs = cut_lineage(pairs.join(places, setting).select(subject, "_setting", "_rows", "_sum"), "links")
    one = F.struct("_setting", F.col("_rows").cast("double").alias("_rows"), "_sum")
    links = pairs.groupBy(subject).agg(F.collect_list(one).alias("_links"), (F.sum("_sum") / F.sum("_rows")).alias("_mean"))
    links = cut_lineage(links.select("_links._setting", "_links._rows", "_links._sum", "_mean").toDF("settings", "rows", "sums", "mean"), "links-by-subject")

    each = links.select("mean", F.explode(F.arrays_zip("settings", "rows", "sums")).alias("l"))
    wanted, counts = np.zeros(len(settings)), settings["_all"].to_numpy(float)
    above = each.groupBy("l.settings").agg(F.sum(F.col("l.sums") - F.col("l.rows") * F.col("mean")).alias("above")).toPandas()
    wanted[above["settings"]] = above["above"]
    numbers = rows.sparkSession.createDataFrame(list(enumerate(_solve(links, wanted, counts).tolist())), "_setting int, _number double")

    groups = connected_components(pairs.select(subject, "_setting"), subject, ["_setting"]).withColumnRenamed("component", "linked_group")
    pairs = pairs.join(numbers, "_setting").withColumn("_settings", F.col("_rows") * F.col("_number"))
    own = pairs.groupBy(subject).agg(F.sum("_rows").alias("entries"), F.sum("_sum").alias("_sum"), F.sum("_settings").alias("_settings"))
    own = cut_lineage(own.join(groups, subject), "effects")
    shift = own.groupBy("linked_group").agg((F.sum("_settings") / F.sum("entries")).alias("_shift"))
    effect = (F.col("_sum") - F.col("_settings")) / F.col("entries") + F.col("_shift")
    return own.join(shift, "linked_group").select(subject, "entries", "linked_group", effect.alias("effect"))
