"""Exact duplicate removal that sends frequent texts another way than rare ones.

Texts are compared by the SHA-256 of their normalised form. A Misra-Gries
summary names the digests that may fill more than a given share of all rows,
of which there are at most one over that share. Their exact counts and winners
are small, so they are broadcast and copies go before any shuffle. The other
digests, whose groups are small by then, are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.common import WHITE_SPACE
from dunlin.operators.numbering import free_names, same, staged
from dunlin.sources.tables import table_path

SUPPORT = 0.001  # share of all rows from which a digest counts as frequent
LEAST_SUPPORT = 0.0001  # the smallest share that Spark's summary takes
GROUP = 1_000_000  # rows of a digest from which it should count as frequent in a very large table


def text_digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a text with each run of white space as one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def support_for(rows: int) -> float:
    """Share of so many rows from which a digest counts as frequent."""
    return min(SUPPORT, max(LEAST_SUPPORT, GROUP / max(rows, 1)))


def frequent_winners(digests: DataFrame, digest: str, key: str, support: float | None = None) -> DataFrame:
    """Per frequent digest: ``digest``, ``keep_id`` (smallest key) and ``group_size``.

    The summary may name digests that are rarer, and these are counted too;
    it holds at most ``1 / support`` digests, whatever the input. Unless given,
    ``support`` follows from the number of rows.
    """
    support = support or support_for(digests.count())
    names = digests.stat.freqItems([digest], support).first()[0] or []
    return (digests.where(F.col(digest).isin([n for n in names if n is not None]))
            .groupBy(F.col(digest).alias("digest"))
            .agg(F.min(key).alias("keep_id"), F.count("*").alias("group_size")))


def duplicate_report(df: DataFrame, key: str = "doc_id", text: str = "text",
                     support: float | None = None) -> DataFrame:
    """One row per input row: its key, the key that stays, the group's size, and the verdict.

    Of equal texts the row with the smallest key stays; null keys lose to all
    others. Where rows repeat both key and text, all but one of them are marked as dropped.
    """
    rows = staged(df.select(F.col(key).alias("key"), text_digest(text).alias("digest")), "text-digests")
    winners = staged(frequent_winners(rows, "digest", "key", support), "frequent-texts")
    frequent = rows.join(F.broadcast(winners), "digest")
    first = Window.partitionBy("digest").orderBy(F.col("key").asc_nulls_last())
    # Only rows that share the winner's key compete for the one place.
    settled = frequent.where(~same(F.col("key"), F.col("keep_id"))).withColumn("kept", F.lit(False))
    finalists = frequent.where(same(F.col("key"), F.col("keep_id"))).withColumn(
        "kept", F.row_number().over(first) == 1)
    rare = rows.join(F.broadcast(winners), "digest", "left_anti")
    group = Window.partitionBy("digest")
    rare = rare.select("digest", "key", F.min("key").over(group).alias("keep_id"),
                       F.count("*").over(group).alias("group_size"),
                       (F.row_number().over(first) == 1).alias("kept"))
    return (settled.unionByName(finalists).unionByName(rare)
            .select(F.col("key").alias(key), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")))


def drop_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    support: float | None = None) -> DataFrame:
    """The rows that stay, with all their columns.

    Copies of frequent texts go before the shuffle, so no group of whole texts
    is large. Exactly one row of each text stays, also where keys repeat or are null.
    """
    digest, place = free_names(df, "_digest", "_place")
    slim = staged(df.select(F.col(key).alias("key"), text_digest(text).alias("digest")), "text-digests")
    winners = staged(frequent_winners(slim, "digest", "key", support), "frequent-texts").select(
        F.struct("digest", "keep_id").alias("_winner"))
    rows = df.withColumn(digest, text_digest(text))
    beaten = (F.col(digest) == F.col("_winner.digest")) & ~same(F.col(key), F.col("_winner.keep_id"))
    rows = rows.join(F.broadcast(winners), beaten, "left_anti")
    first = Window.partitionBy(digest).orderBy(F.col(key).asc_nulls_last())
    return rows.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).drop(digest, place)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which document of each group stays."""
    return duplicate_report(spark.read.parquet(table_path(tables_dir, "documents")))
