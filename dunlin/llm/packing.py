"""Packing documents into token sequences of fixed length with little left empty.

Documents are tokenized and cut into pieces. How many pieces of each length
there are decides the packing, and that table has at most one row per possible
length, so it is planned in one place at any corpus size. The plan takes the
longest piece left and looks for one, two or three lengths that fill the gap
exactly; where none do, the longest that fits goes in and the search repeats.
Each found combination is used as often as pieces last. The plan's entries are
ranges of pieces of one length, and a join gives every piece its place.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.numbering import number_rows, staged
from dunlin.sources.tables import table_path

CAPACITY = 2048
END_OF_TEXT = 0  # token put after every document
RANKS = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks(tokenizers: str | None = None) -> str:
    """Path of the rank file in the folder of vocabulary files, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per process. Special tokens are plain text to it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document of so many tokens start: all full but the first."""
    first = length % capacity
    return [0, *range(first, length, capacity)] if first and length > capacity else list(range(0, length, capacity))


def token_pieces(df: DataFrame, key: str, text: str, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    The checksum covers the piece's ids as little-endian 32-bit numbers. A null
    text is empty: one piece that holds the end token alone.
    """
    schema = T.StructType([
        T.StructField("key", df.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, body in enumerate(batch.column(1)):
                ids = np.array([*tokens.encode_ordinary(body.as_py() or ""), END_OF_TEXT], "<u4")
                at = cut_points(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(at, [*at[1:], len(ids)])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *[pa.array(values, pa.int64()) for values in (starts, lengths, sums)]], names=schema.names)

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


class Lengths:
    """Counts of pieces by length, with the lengths that are left as bits of one number."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter({length: n for length, n in counts.items() if n})
        self.capacity = capacity
        self.have = sum(1 << length for length in self.left)
        self.mirror = sum(1 << (capacity - length) for length in self.left)

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
            if not self.left[length]:
                self.have ^= 1 << length
                self.mirror ^= 1 << (self.capacity - length)

    def enough(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[length] >= n for length, n in Counter(lengths).items())

    def longest(self, most: int) -> int:
        """The longest length of at most ``most`` that is left, or 0."""
        return (self.have & ((1 << (most + 1)) - 1)).bit_length() - 1 if self.have & ((1 << (most + 1)) - 1) else 0

    def exact(self, used: tuple[int, ...], gap: int) -> tuple[int, ...]:
        """One, two or three lengths that sum to ``gap`` and are left beside ``used``, longest first."""
        if self.enough((*used, gap)) and self.left[gap]:
            return (gap,)
        if found := self.pair(used, gap):
            return found
        first = self.longest(gap - 2) if gap > 2 else 0
        while first * 3 >= gap and first:
            if found := self.pair((*used, first), gap - first):
                return (first, *found)
            first = self.longest(first - 1) if first > 1 else 0
        return ()

    def pair(self, used: tuple[int, ...], total: int) -> tuple[int, ...]:
        both = self.have & (self.mirror >> (self.capacity - total))  # bit b: b and total - b are left
        while both:
            b = both.bit_length() - 1
            if b * 2 < total:
                break
            if self.enough((*used, b, total - b)):
                return (b, total - b)
            both ^= 1 << b
        return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences are filled with each, using up all pieces."""
    pieces, plan = Lengths(counts, capacity), []
    while pieces.have:
        chosen = (pieces.longest(capacity),)
        while gap := capacity - sum(chosen):
            if found := pieces.exact(chosen, gap):
                chosen += found
                break
            fit = pieces.longest(gap)
            while fit and not pieces.enough((*chosen, fit)):
                fit = pieces.longest(fit - 1) if fit > 1 else 0
            if not fit:
                break
            chosen += (fit,)
        times = min(pieces.left[length] // n for length, n in Counter(chosen).items())
        pieces.take(chosen, times)
        plan.append((chosen, times))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Ranges of equal pieces: length, first piece, pieces, first sequence, offset in the sequence."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def pack(df: DataFrame, key: str, text: str, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and place there.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Rows that repeat are packed as often as they occur.
    """
    spark = df.sparkSession
    pieces = staged(token_pieces(df, key, text, ranks, capacity), "token-pieces")
    # At most ``capacity`` rows come to the driver.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    ranges = spark.createDataFrame(places(plan_sequences(counts, capacity)),
                                   "of long, first long, times long, sequence long, offset long")
    numbered = number_rows(pieces, ["length"], ["key", "piece"], "place", "pieces-by-length")
    inside = (F.col("length") == F.col("of")) & (F.col("place") >= F.col("first")) & (
        F.col("place") < F.col("first") + F.col("times"))
    # A plan has a few entries per length, so its size is bounded by the sequence length.
    return numbered.join(F.broadcast(ranges), inside).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; ``tokenizers`` is the folder of vocabulary files."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(docs, "doc_id", "text", default_ranks(tokenizers))
