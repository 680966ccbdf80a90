"""Graph algorithms expressed as iterated DataFrame joins and aggregations.

Neither algorithm materialises node pairs. Connected components run on the
bipartite graph of nodes and the groups they belong to; PageRank over
finishing orders pushes rank through per-race ordered windows instead of an
edge list, so each iteration costs one pass over the entries. Iterations
run on the Spark driver as a loop of jobs; state is checkpointed to the
shared checkpoint folder so lineage stays short and lost executors re-read
it instead of recomputing from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import bucketed, checkpoint_state


def connected_components(memberships: DataFrame, node: str, groups: list[str]) -> DataFrame:
    """Component of every node, labelled by the smallest node id in it: ``node``, ``component``.

    Two nodes are linked when they share a group. Each round gives every
    group the smallest label of its members and every node the smallest
    label of its groups, then jumps each label to its own label's label,
    which halves long chains. A round is one small job over distinct
    (node, group) memberships; the loop stops when no label changes.
    """
    m = checkpoint_state(
        memberships.select(F.col(node).alias("_n"), *[F.col(g) for g in groups])
        .where(F.col("_n").isNotNull())
        .dropDuplicates()
    )
    labels = checkpoint_state(m.select("_n").distinct().withColumn("_l", F.col("_n")))
    while True:
        group_min = m.join(labels, "_n").groupBy(*groups).agg(F.min("_l").alias("_gl"))
        node_min = m.join(group_min, groups).groupBy("_n").agg(F.min("_gl").alias("_nl"))
        step = labels.join(node_min, "_n").select("_n", F.col("_l").alias("_old"), F.least("_l", "_nl").alias("_l"))
        hop = step.select(F.col("_n").alias("_p"), F.col("_l").alias("_pl"))
        labels = checkpoint_state(step.join(hop, step._l == hop._p).select("_n", "_old", F.least("_l", "_pl").alias("_l")))
        if labels.where(F.col("_l") != F.col("_old")).isEmpty():
            break
        labels = labels.drop("_old")
    return labels.select(F.col("_n").alias(node), F.col("_l").alias("component"))


def _ordered_sum(events: DataFrame, partition: str, descending: bool) -> DataFrame:
    """Running sum of ``val`` over ``key`` within each partition; at equal keys queries come first.

    For a query row the result is the sum of values whose key is strictly
    greater (``descending``) or strictly smaller than its own key.
    """
    key = F.desc("key") if descending else F.asc("key")
    w = Window.partitionBy(partition).orderBy(key, F.asc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("running", F.sum("val").over(w)).where(F.col("kind") == 0)


def finishing_order_pagerank(entries: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                             max_rounds: int = 10000) -> DataFrame:
    """PageRank of the beaten-by graph of classified finishes: ``driverid``, ``score``.

    ``entries`` holds (raceid, driverid, position) of classified finishes.
    In each race a driver links to every other driver who finished ahead
    (a driver with several entries is ahead if any of its entries is ahead
    of any entry of the other); links sum over races as weights. Nodes with
    no out-link spread their rank evenly; teleport is uniform.

    Each round passes on the ranks along the links and spreads what is then
    missing to a sum of 1 (teleport and nodes without links) evenly. As the
    sum stays 1, an error only lasts as long as the links keep it apart, which
    in a well linked graph takes a fraction of the rounds that the damping
    alone would need.
    """
    spark = entries.sparkSession
    per_race = checkpoint_state(
        entries.where(F.col("position").isNotNull() & F.col("driverid").isNotNull())
        .groupBy("raceid", "driverid")
        .agg(F.min("position").alias("minp"), F.max("position").alias("maxp"))
    )
    n_nodes = per_race.select("driverid").distinct().count()
    if n_nodes == 0:
        return spark.createDataFrame([], "driverid bigint, score double")

    # Out-weight of u: drivers of the same race with an entry ahead of u's last entry.
    events = per_race.select(
        "raceid", "driverid", "minp", "maxp",
        F.explode(F.array(
            F.struct(F.col("maxp").alias("key"), F.lit(0).alias("kind"), F.lit(0).alias("val")),
            F.struct(F.col("minp").alias("key"), F.lit(1).alias("kind"), F.lit(1).alias("val")),
        )).alias("ev"),
    ).select("raceid", "driverid", "minp", "maxp", "ev.*")
    ahead_counts = _ordered_sum(events, "raceid", descending=False).select(
        "driverid", (F.col("running") - F.when(F.col("minp") < F.col("maxp"), 1).otherwise(0)).alias("w")
    )
    out_weight = ahead_counts.groupBy("driverid").agg(F.sum("w").cast("double").alias("w"))
    # Entries lie in buckets by race, so the per-race window of an iteration
    # needs no shuffle; the rank vector (one row per driver) is joined to
    # them by broadcast when small and carries each out-weight.
    entries_by_race = bucketed(per_race, "raceid")

    def step(y: DataFrame) -> DataFrame:
        x = y.select("driverid", "w", "y", F.when(F.col("w") > 0, F.col("y") / F.col("w")).otherwise(0.0).alias("x"))
        e = entries_by_race.join(x, "driverid")
        # Each entry both gives its share (keyed by its last position) and asks
        # for the shares of entries behind it (keyed by its best position).
        events = e.select(
            "raceid", "driverid", "minp", "maxp", "x", "w", "y",
            F.explode(F.array(
                F.struct(F.col("maxp").alias("key"), F.lit(1).alias("kind"), F.col("x").alias("val")),
                F.struct(F.col("minp").alias("key"), F.lit(0).alias("kind"), F.lit(0.0).alias("val")),
            )).alias("ev"),
        ).select("raceid", "driverid", "minp", "maxp", "x", "w", "y", "ev.*")
        received = _ordered_sum(events, "raceid", descending=True).select(
            "driverid", "w", "y",
            (F.coalesce(F.col("running"), F.lit(0.0)) - F.when(F.col("maxp") > F.col("minp"), F.col("x")).otherwise(0.0)).alias("c"),
        )
        return received.groupBy("driverid").agg(
            (F.lit(damping) * F.sum("c")).alias("passed"), F.first("w").alias("w"), F.first("y").alias("before")
        )

    def normalised(y: DataFrame) -> DataFrame:
        total = y.agg(F.sum("y")).first()[0]
        return y.select("driverid", (F.col("y") / F.lit(total)).alias("score"))

    ranks = checkpoint_state(out_weight.withColumn("y", F.lit(1.0 / n_nodes)))
    even = (1.0 - damping) / n_nodes
    for _ in range(max_rounds):
        # Every step is checkpointed: chained steps make plans that cost more
        # to optimise than the checkpoint costs to write.
        stepped = checkpoint_state(step(ranks))
        # One job gives the sum and bounds the L1 change from above, with the even share of the round before.
        change = F.sum(F.abs(F.col("passed") + F.lit(even) - F.col("before")))
        total, moved = stepped.agg(F.sum("passed"), change).first()
        moved, even = moved + abs(1.0 - total - even * n_nodes), (1.0 - total) / n_nodes
        ranks = stepped.select("driverid", "w", (F.col("passed") + F.lit(even)).alias("y"))
        if moved < tolerance:
            return normalised(ranks)
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")
