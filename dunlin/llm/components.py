"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours. Each component
ends as a star around its smallest node after a number of steps that grows
with the logarithm of its size. Smallest neighbours are found by aggregation
and written before they are joined back, so Spark divides the links of a node
with very many of them among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.numbering import staged


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
    smallest = staged(smallest.select("of", F.least("of", "m").alias("m")), "smallest-neighbours")
    return (both.where("b > a").join(smallest, F.col("a") == F.col("of"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = staged(links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")), "smallest-neighbours")
    others = links.join(smallest, (F.col("a") == F.col("of")) & (F.col("b") > F.col("m")))
    return others.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked node ``a`` but the smallest of its component, that smallest node ``b``.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself make no difference. Null ends are ignored.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        links = staged(_smaller_to_smallest(_larger_to_smallest(links)), "links")
