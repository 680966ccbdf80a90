"""Join operators of the star schema, all equi-joins.

NULL keys never match and repeated keys on the looked-up side multiply rows.
Unless asked otherwise no join algorithm is forced: Spark broadcasts a side whose measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
it at run time) and otherwise sort-merge joins, splitting skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(on) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, dict):
        return list(on.items())
    return [(k, k) if isinstance(k, str) else tuple(k) for k in on]


def lookup_join(fact: DataFrame, dim: DataFrame, on, columns: dict[str, str], how: str = "left", sort: bool = True) -> DataFrame:
    """Add ``columns`` (output name -> dim column) from ``dim`` where the keys match.

    ``on`` is a column name, a list of names, or a mapping of fact key to
    dim key (several keys make a composite-key lookup). The dim side is
    projected to its keys and wanted columns and renamed before joining, so
    names shared with the fact never clash. Unmatched fact rows keep NULLs.

    With ``sort=False`` each task keeps its part of ``dim`` in a hash table
    and passes the fact's rows by unsorted. That suits a long fact with
    short rows, which take far more memory in a sort than in the shuffle.
    """
    pairs = _pairs(on)
    keys = [F.col(d).alias(f"_lk{i}") for i, (_, d) in enumerate(pairs)]
    right = dim.select(*keys, *[F.col(src).alias(out) for out, src in columns.items()])
    right = right if sort else right.hint("shuffle_hash")
    cond = reduce(lambda a, b: a & b, [fact[f] == right[f"_lk{i}"] for i, (f, _) in enumerate(pairs)])
    return fact.join(right, cond, how).drop(*[f"_lk{i}" for i in range(len(pairs))])
