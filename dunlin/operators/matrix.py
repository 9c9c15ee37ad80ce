"""Sparse matrix products over ``(i, j, v)`` cell DataFrames.

A product joins M's column index to N's row index and sums the products per
output cell. M is dealt out by row, once; where N is known to be small every
task holds it, and the products are never shuffled.

Results are ``(i, j, v)`` again, so products chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numeric import int32_running_sum
from dunlin.session import checkpoint_root


def _terms(m: DataFrame, n: DataFrame, small_n: bool) -> DataFrame:
    # Spread by whole rows of M: each task then holds all terms of its output
    # cells, so neither the sum nor the ordered fold shuffles the products. The
    # number is given because the join multiplies a small M into much more work
    # than its size suggests, by which adaptive execution would merge the tasks.
    session = m.sparkSession
    spread = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    left = m.repartition(spread, "i").select(F.col("i"), F.col("j").alias("t"), F.col("v").alias("mv"))
    right = n.select(F.col("i").alias("t"), F.col("j"), F.col("v").alias("nv"))
    return left.join(F.broadcast(right) if small_n else right, "t").select(
        "i", "j", "t", (F.col("mv") * F.col("nv")).alias("p"))


def multiply(m: DataFrame, n: DataFrame, small_n: bool = False) -> DataFrame:
    """``P[i,j] = sum_t M[i,t] * N[t,j]`` in doubles, for cells with at least one term.

    ``small_n`` says that N's size is bounded by its checked shape, so every task may hold it.
    """
    return _terms(m, n, small_n).groupBy("i", "j").agg(F.sum("p").alias("v"))


def multiply_int32(m: DataFrame, n: DataFrame, small_n: bool = False) -> DataFrame:
    """The product with a 32-bit running sum cut after every term, terms in ascending ``t``.

    The fold is not associative, so each output cell gathers its terms; a
    cell has at most one term per inner index, so the group is bounded by the
    inner dimension, not by the data volume.
    """
    terms = F.sort_array(F.collect_list(F.struct("t", "p"))).alias("terms")
    grouped = _terms(m, n, small_n).groupBy("i", "j").agg(terms)
    return grouped.select("i", "j", int32_running_sum("terms").alias("v"))


def power_chain(m: DataFrame, n: DataFrame, times: int, small_n: bool = False) -> DataFrame:
    """``M * N^times``, dropping zero cells.

    The power of the square matrix N is formed first (its size is fixed by its
    shape), so the large matrix M is joined only once however long the chain.
    Each power is checkpointed to the shared checkpoint folder, which cuts its
    lineage so later steps neither recompute nor re-plan it.
    """
    checkpoint_root(n.sparkSession)
    power = n
    for _ in range(times - 1):
        power = multiply(power, n, small_n).checkpoint()
    return multiply(m, power, small_n).filter(F.col("v") != 0)
