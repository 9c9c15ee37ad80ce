"""Top-k rankings, globally or per group.

Per-group rankings use ``row_number`` over a window partitioned by the group,
filtered to ``rank <= k``. Catalyst turns that filter into a partial
``WindowGroupLimit`` before the shuffle, so a hot group moves at most ``k``
rows per map task. A global ranking is ``orderBy().limit(k)``, planned as a
``TakeOrderedAndProject`` that keeps ``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.operators.numbering import number_rows


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k without gaps or shared ranks; ``k=None`` ranks all rows."""
    if k is None:  # numbered by many tasks, as a group may be as large as the input
        return number_rows(df, list(group_cols), list(order), rank_col, "ranking").withColumn(rank_col, F.col(rank_col) + 1)
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_by_count(rows: DataFrame, group_cols: Sequence[str], key_col: str, k: int | None,
                  count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Count rows per (group, key) and keep the ``k`` largest counts per group.

    Ties are broken by the key ascending; rows with a null key are dropped.
    """
    counts = (rows.filter(F.col(key_col).isNotNull())
              .groupBy(*group_cols, key_col).agg(F.count(F.lit(1)).alias(count_col)))
    ranked = top_k(counts, group_cols, [F.desc(count_col), F.asc(key_col)], k, rank_col)
    return ranked.select(*group_cols, rank_col, key_col, count_col)
