"""Comparison of two versions of a table by key, reading only the ranges of keys that differ.

A stored version is divided into ranges of keys, one folder each, and keeps the
row count and a sum of row hashes of every range. Two versions are compared from
the top: ranges with equal hashes are equal and stay unread, and the rows of the
others are joined by key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.numbering import same

RANGES = 64


class Version(NamedTuple):
    rows: DataFrame    # with ``part``, the range of keys that a row is in
    hashes: DataFrame  # (part, rows, hash)


def range_width(keys: DataFrame, key: str, ranges: int = RANGES) -> int:
    """How many whole numbers a range holds if ``ranges`` of them cover all keys."""
    low, high = keys.agg(F.min(key), F.max(key)).first()
    return 1 if low is None else (high - low) // ranges + 1


def store_version(df: DataFrame, key: str, folder: str, width: int) -> Version:
    """Write a table with one row per ``key``, a whole number, to a new folder."""
    part = F.expr(f"cast(floor(`{key}` / {width}) as bigint)")
    df.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{folder}/rows")
    rows = df.sparkSession.read.schema(f"{schema_of(df)}, part bigint").parquet(f"{folder}/rows")
    digest = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    rows.groupBy("part").agg(F.count("*").alias("rows"), F.sum(digest).alias("hash")).write.parquet(f"{folder}/hashes")
    return read_version(df.sparkSession, folder, schema_of(df))


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def read_version(spark: SparkSession, folder: str, schema: str) -> Version:
    return Version(spark.read.schema(f"{schema}, part bigint").parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/hashes"))


def differing_ranges(old: Version, new: Version) -> DataFrame:
    """The ranges (part) whose rows differ between two versions."""
    other = new.hashes.select(F.col("part").alias("of"), F.struct("rows", "hash").alias("theirs"))
    both = old.hashes.join(other, F.col("part") == F.col("of"), "full")
    return both.where(~same(F.struct("rows", "hash"), F.col("theirs"))).select(F.coalesce("part", "of").alias("part"))


def changes(old: Version, new: Version, key: str) -> DataFrame:
    """One row per key whose rows differ: ``key``, ``change``, and the other columns as ``old_`` and ``new_``.

    ``change`` is ``added``, ``removed`` or ``changed``.
    """
    names = [c for c in old.rows.columns if c not in (key, "part")]
    parts = differing_ranges(old, new)
    sides = [version.rows.join(F.broadcast(parts), "part", "left_semi").select(  # one row per range
        F.col(key).alias(f"{side}_key"), *[F.col(c).alias(f"{side}_{c}") for c in names], F.struct(*names).alias(f"{side}_row"))
        for side, version in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], F.col("old_key") == F.col("new_key"), "full").where(~same(F.col("old_row"), F.col("new_row")))
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    return both.select(F.coalesce("old_key", "new_key").alias(key), change.alias("change"),
                       *[f"{side}_{c}" for side in ("old", "new") for c in names])


def apply_changes(old: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The old rows with the changes made: the rows of the new version."""
    names = [c for c in old.columns if c != key]
    stays = old.join(changed.select(key), key, "left_anti").select(key, *names)
    return stays.unionByName(changed.where("change <> 'removed'").select(key, *[F.col(f"new_{c}").alias(c) for c in names]))
