"""Near-duplicate documents by SimHash, with no pair inside the radius missed.

A fingerprint has a bit set where most of the hashes of a text's word shingles
have it. Fingerprints are looked up in several tables, each of which compares
them under one bit mask. The masks form a covering: whichever few bits two
fingerprints differ in, some mask leaves all of them out, so the two meet in
that table's bucket. Buckets too large to compare are divided by a further
covering of the same kind, which loses no pair either. Equal fingerprints are
compared as one, and a bucket yields links that connect its near fingerprints,
not all pairs of them.
"""

from __future__ import annotations

import random
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dunlin.llm.common import keep_counts, row_keys
from dunlin.llm.components import smallest_reachable
from dunlin.operators.numbering import staged
from dunlin.sources.tables import table_path

BITS = 64
SHINGLE = 3  # words
DISTANCE = 3  # bits
SEED = 42
PART = 1 << 16  # hashes whose bits are added up at a time
BUCKET = 1024  # fingerprints that one task compares with one another


def fingerprint_text(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words.

    Letters A-Z are lower-cased, words end at ASCII white space, and a text of
    fewer words than a shingle is one shingle. A bit needs more than half of all hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), PART):
        octets = hashes[at:at + PART].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle: int = SHINGLE) -> Column:
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return of(text)


def covering_masks(distance: int, level: int = 0) -> list[int]:
    """Signed 64-bit masks such that any ``distance`` bits lie outside at least one of them.

    Each bit position gets a nonzero vector of ``distance + 1`` bits, and each
    nonzero vector v of that length makes a mask of the positions whose vector
    has an odd product with v. Any ``distance`` vectors leave some v orthogonal
    to all. Every level deals the vectors to other positions.
    """
    vectors = range(1, 2 ** (distance + 1))
    positions = list(range(BITS))
    random.Random(level).shuffle(positions)
    given = {position: vectors[i % len(vectors)] for i, position in enumerate(positions)}
    masks = [sum(1 << p for p, vector in given.items() if (vector & v).bit_count() % 2) for v in vectors]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``distance`` bits of each other, one fewer than values at most."""
    links, rest = [], values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= distance  # of signed numbers it counts the absolute value
            links += [(int(value), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def link_buckets(distance: int):
    @pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return pd.Series([near_links(np.asarray(bucket, np.int64), distance) for bucket in buckets])

    return links


def fingerprint_links(values: DataFrame, distance: int = DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    ``values`` has one column of distinct fingerprints. A bucket that is still
    too large at some level goes on to the next, which halves the bits that its
    members can differ in, until at most ``bucket`` members are left.
    """
    rows = values.toDF("value").withColumn("bucket", F.lit(0).cast("long"))
    found, level = None, 0
    while True:
        masks = F.array(*[F.lit(mask) for mask in covering_masks(distance, level)])
        # Different buckets may share a hash: members are then compared in vain, and none is lost.
        rows = rows.select("value", F.explode(F.transform(masks, lambda mask, table: F.xxhash64(
            "bucket", table, F.col("value").bitwiseAND(mask)))).alias("bucket"))
        large = staged(rows.groupBy("bucket").count().where(F.col("count") > bucket).select("bucket"), "large-buckets")
        small = rows.join(large, "bucket", "left_anti").groupBy("bucket").agg(F.collect_list("value").alias("members"))
        links = (small.where(F.size("members") > 1)
                 .select(F.explode(link_buckets(distance)("members")).alias("link")).select("link.a", "link.b"))
        found = links if found is None else found.union(links)
        if large.isEmpty():
            return found
        rows = staged(rows.join(large, "bucket", "left_semi"), "large-bucket-members")
        level += 1


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` (long) and ``component_id``.

    The component holds all rows reachable over links of at most ``distance``
    differing bits; its id is the smallest key, null only if all keys are. Null
    and empty texts have fingerprint zero and are linked like others. Also
    returns the ``key_hash`` and ``text_hash`` of the row.
    """
    by_key, by_text = row_keys(key, text)
    rows = staged(df.select(F.col(key).alias("key"), fingerprints(text, shingle).alias("fingerprint"),
                            by_key.alias("key_hash"), by_text.alias("text_hash")), "fingerprints")
    nodes = staged(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(nodes.select("fingerprint"), distance))
    nodes = nodes.join(roots, F.col("fingerprint") == F.col("a"), "left").select(
        "fingerprint", "least", F.coalesce("b", "fingerprint").alias("root"))
    components = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    members = nodes.join(components, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id", "key_hash", "text_hash")


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The row with the smallest key of every component, with the columns of ``df``."""
    found = near_duplicates(df, key, text, **options)
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), "fingerprint", "key_hash", "text_hash")).alias("first")
    # Rows without any key share the id null and are told apart by fingerprint.
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = found.groupBy("component_id", alone.alias("alone")).agg(first)
    return keep_counts(df, kept.select("first.key_hash", "first.text_hash", F.lit(1).alias("copies")), key, text)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and group of near duplicates."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
