"""Row-level relational helpers: deduplication, projection, scoping and counting."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key, cluster=None) -> DataFrame:
    """Drop exact repeated rows; rows equal in ``key`` are known to be copies.

    Without ``cluster`` this is a keyed ``dropDuplicates``, which Spark
    pre-aggregates in each task before the shuffle. With ``cluster`` (a
    prefix of the key, such as race and driver) the rows are shuffled on it
    first, so windows over the result need no further shuffle. Each task then
    sorts its rows and drops those equal to the row before. A hash table of
    all rows would take several times the memory of that sort and could not
    be spilled in pieces, and windows ordered by the rest of the key would
    sort again. The number of partitions is the session's and is not reduced,
    as rows this short pack closely.
    """
    if not cluster:
        return df.dropDuplicates(list(key))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in dict.fromkeys([*key, *df.columns]) if c not in cluster]
    rows = Window.partitionBy(*cluster).orderBy(*order)
    # Columns are compared one by one, as a struct of them would be sorted along with the row. The first row of a group has none before it.
    same = reduce(and_, [F.lag(c).over(rows).eqNullSafe(F.col(c)) for c in order], F.lag(F.lit(True)).over(rows).isNotNull())
    return df.repartition(partitions, *cluster).withColumn("_copy", same).where(~F.col("_copy")).drop("_copy")
