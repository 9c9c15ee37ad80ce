"""Mixing sources to target weights by systematic sampling.

Sources share the corpus size by weight, and none is asked for more than a set
number of copies of itself. Within a source the expected copies of its
documents are summed up in order of size, one random offset is added, and a
document is emitted once for every whole number that its share of the sum
crosses. Neighbours in that order are alike in size, so the words taken come
close to the target. What a few very long documents take above or below their
share, the shorter ones, drawn after them with the same offset, make up for.
Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.common import WORD, keep_counts, row_keys
from dunlin.operators.numbering import number_rows, same, staged
from dunlin.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
LONG = 0.1  # share of its source's target above which a document is drawn before the others
SEED = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Each source's ``target``, from one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. What a
    source may not take is shared among the others by weight: the first rate
    at which all sources with a higher limit can take their part is final.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                           / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # Counting a source as full that is not lowers the rate, so the highest that fits is the right one.
    rate = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everything)
    return rows.select("source", "source_size", F.least(rate * F.col("weight"), F.col("limit")).alias("target"))


def copies_at(place: Column, rate: Column, offset: Column, max_copies: int) -> Column:
    """Whole numbers crossed between the sums before and after a document."""
    crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    return F.least(crossed, F.lit(max_copies)).cast("long")


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """One row per input row: ``key``, ``size``, ``source_size``, ``target`` and ``copies``.

    Also returns the ``key_hash`` and ``text_hash`` of the row. Documents
    without words are never taken. A null source is a source of its own.
    """
    by_key, by_text = row_keys(key, text)
    slim = df.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                     by_key.alias("key_hash"), by_text.alias("text_hash"))
    slim = slim.withColumn("shuffled", F.xxhash64(F.lit(seed), "key_hash", "text_hash"))
    slim = staged(slim, "document-sizes")  # or the sort would count all words twice, to find its ranges
    rows = number_rows(slim, ["source"], ["size", "shuffled"], "place", "mix-order")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit(0), "source"), F.lit(1 << 30)) / float(1 << 30)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    rows = rows.join(targets, same(F.col("source"), F.col("of"))).drop("of")
    rows = rows.withColumn("long", F.col("size") > F.col("target") * LONG)
    long_copies = copies_at(F.col("place"), F.col("rate"), offset, max_copies)
    short = rows.groupBy("source").agg(
        (F.max("target") - F.sum(F.when(F.col("long"), long_copies * F.col("size")).otherwise(0))).alias("left"),
        F.sum(F.when(F.col("long"), 0).otherwise(F.col("size"))).alias("short_size"))
    short = short.select(F.col("source").alias("of"), F.when(F.col("short_size") > 0, F.greatest(
        F.lit(0.0), F.least(F.col("left") / F.col("short_size"), F.lit(float(max_copies))))).otherwise(0.0).alias("short_rate"))
    copies = copies_at(F.col("place"), F.when(F.col("long"), F.col("rate")).otherwise(F.col("short_rate")), offset, max_copies)
    return rows.join(short, same(F.col("source"), F.col("of"))).select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"), "key_hash", "text_hash")


def mixed_rows(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``df``."""
    counts = mix(df, key, source, text, **options).groupBy("key_hash", "text_hash").agg(F.sum("copies").alias("copies"))
    return keep_counts(df, counts, key, text)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"), "copies")
