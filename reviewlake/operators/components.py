"""Connected components of a large undirected graph with DataFrame joins.

Alternates the "large-star" and "small-star" steps of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii (Connected Components in MapReduce and
Beyond, SoCC 2014) until the edge set stops changing. Each step is a grouped
minimum and a join over the edges, never a pairing of all neighbours; the
number of rounds grows with the logarithm of the component size. Edges are
pinned with a reliable checkpoint every round, so lineage stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(pairs: DataFrame) -> DataFrame:
    return (pairs.filter(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _canonical(both.join(low, "a").filter(F.col("b") > F.col("a"))
                          .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(low, "u")
    return _canonical(joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
                      .unionByName(joined.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node of its component.

    Returns ``node`` and ``component``. Raises if the edges still change after
    ``max_rounds`` rounds rather than returning a partial labelling.
    """
    current = _canonical(edges).checkpoint(eager=True)
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("component"))
