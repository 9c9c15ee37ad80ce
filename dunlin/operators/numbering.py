"""Numbering rows in order within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.session import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its task below these bits


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def same(left: Column, right: Column) -> Column:
    """Equality under which nulls are equal."""
    return left.eqNullSafe(right)


def number_rows(df: DataFrame, groups: list[str], order: list[str | Column], name: str,
                stage: str = "numbered") -> DataFrame:
    """Add ``name``: each row's place from 0 in its group, in the given order.

    A range shuffle spreads every group, hot ones too, over many tasks. Each
    task numbers its own rows, and the rows that its group has in earlier
    tasks are added from a table of one row per task and group. Ties are
    numbered in any order; nulls come first and form one group.
    """
    at, task, first, before, count, run = free_names(
        df, "_at", "_task", "_first", "_before", "_count", "_run")
    keys = [F.col(c) if isinstance(c, str) else c for c in [*groups, *order]]
    rows = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn(at, F.monotonically_increasing_id()), stage)
    rows = rows.withColumn(task, F.shiftright(at, _ROW_BITS))
    runs = rows.groupBy(task, *groups).agg(F.min(at).alias(first), F.count("*").alias(count))
    earlier = (Window.partitionBy(*groups).orderBy(task)
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.struct(task, *groups).alias(run), first,
        F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(before))
    runs = runs.withColumnRenamed(first, count)
    return (rows.join(runs, same(F.struct(task, *groups), F.col(run)))
            .withColumn(name, F.col(before) + F.col(at) - F.col(count))
            .drop(at, task, count, before, run))
