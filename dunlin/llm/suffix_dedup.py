"""Removal of passages that an earlier document already holds, byte for byte.

Every string of a given length goes to the place where equal ones meet: of all
its short substrings, one is picked by hash as its anchor, and consecutive
strings with the same anchor travel together as one stretch of text. Stretches
are sorted by anchor, content and document. Of equal stretches, all but the
first are repeats. Stretches that share an anchor only may still have strings in
common, at the ends of a copied passage for instance. Their texts are fetched,
and all their suffixes are sorted: prefix polynomial hashes and binary search
find how far two suffixes agree, so a comparison takes a logarithmic number of
steps, and a mergesort brings equal strings together. Strings that the hashes
call equal are compared byte by byte before anything is removed.

Only hashes and places of stretches are shuffled for the whole corpus, about
one for every seventeen bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dunlin.operators.numbering import free_names, staged
from dunlin.sources.tables import table_path

LENGTH = 50  # bytes that must agree
ANCHOR = 16  # bytes of the substring by which equal strings find each other
PIECE = 1 << 17  # bytes that are hashed at a time, so that the arrays stay in the processor's cache
SORTED = 1 << 20  # bytes of text whose suffixes one sort takes
GROUP = 10_000  # stretches of one anchor that are sorted together; more are divided into single strings
BASE = 0x9E3779B97F4A7C15
LAST = 2 ** 63 - 1  # stands for a null key


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2 ** 64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        found.append(np.multiply.accumulate(row))
    return found[0], found[1]


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, from which that of any part follows at once."""

    def __init__(self, text: np.ndarray):
        up, self.down = powers(max(PIECE + 1, 1 << len(text).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=self.sums[1:])

    def of(self, start, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on all of the given ones."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def runs_of(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of equal rows."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    first = np.flatnonzero(new)
    return first, np.append(first, len(new))[1:] - 1


def stretches(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of joined documents that end at ``ends``: anchor, content, document, start, span, size.

    ``size`` bytes from ``start`` are the stretch. Where it repeats itself, as
    in a long row of dashes, ``span`` covers all repeats in a row.
    """
    hashes = PrefixHashes(text)
    grams = mixed((hashes.sums[ANCHOR:] - hashes.sums[:-ANCHOR]) * hashes.down[:len(text) - ANCHOR + 1])
    low = np.uint64(0xFFFFFFFF)
    least = sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - ANCHOR + 1)
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= ends[document])
    anchor, document = (least[start] & low).astype(np.int64), document[start]
    first, last = runs_of(anchor, document)
    begin, end, document = start[first], start[last] + length, document[first]
    anchors = grams[anchor[first]]
    content = mixed(hashes.of(begin, end - begin) + (end - begin).astype(np.uint64))
    first, last = runs_of(anchors, content, document)
    return anchors[first], content[first], document[first], begin[first], end[last] - begin[first], (end - begin)[first]


def joined_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def text_stretches(df: DataFrame, length: int) -> DataFrame:
    """The stretches of all rows (``key``, ``twin``, ``text``): anchor, content, key, twin, start, span, size."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, bounds = joined_texts(batch.column(2))
            for at in range(int(bounds[0]), int(bounds[-1]) - length + 1, PIECE):
                piece = text[at:min(at + PIECE + length - 1, int(bounds[-1]))]
                inside = slice(np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, at + len(piece), "left"))
                ends = np.minimum(bounds[1:][inside] - at, len(piece))
                anchor, content, row, start, span, size = stretches(piece, ends, length)
                row += inside.start
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                    *[pa.array(x.astype(np.int32)) for x in (start + at - bounds[row], span, size)]],
                    names=["anchor", "content", "key", "twin", "start", "span", "size"])

    return df.mapInArrow(scan, "anchor long, content long, key long, twin int, start int, span int, size int")


def judge_stretches(rows: DataFrame) -> DataFrame:
    """The stretches that matter: repeats, and with ``open`` the first of each content that shares its anchor.

    The range sort divides stretches of frequent anchors, and even equal ones,
    among tasks. What a task cannot tell about the first and last anchor it
    sees is left open too.
    """
    columns = ["anchor", "key", "twin", "start", "span", "size"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, True  # rows of the latest content, and whether they are open and returned
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            anchor, content, key = (table.column(c).to_numpy() for c in ("anchor", "content", "key"))
            first, last = runs_of(anchor, content)
            repeat = key != np.repeat(key[first], last - first + 1)
            group, group_end = runs_of(anchor[first])  # the contents of each anchor
            least, most = np.minimum.reduceat(key[first], group), np.maximum.reduceat(key[first], group)
            shared = least != most
            shared[-1] = group[-1] != group_end[-1]
            shared[0] |= known
            opened = ~repeat & np.repeat(np.repeat(shared, group_end - group + 1), last - first + 1)
            if held is not None and known:
                opened[:len(held)] = False
            known = bool(shared[-1])
            chosen = np.flatnonzero(repeat | opened)
            yield from (table.take(pa.array(chosen)).select(columns).append_column("open", pa.array(opened[chosen]))
                        .combine_chunks().to_batches())
            latest = np.flatnonzero(~repeat[first[-1]:]) + first[-1]
            held = table.take(pa.array(latest[:1] if known else latest))
        if not known:
            yield from held.select(columns).append_column("open", pa.array(np.ones(len(held), bool))).to_batches()

    rows = rows.repartitionByRange("anchor", "content", "key").sortWithinPartitions("anchor", "content", "key")
    return rows.mapInArrow(judge, "anchor long, key long, twin int, start int, span int, size int, open boolean")


def agreement(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, the suffixes at ``a`` and ``b`` have in common, by binary search."""
    found = np.zeros(len(a), np.int64)
    step = 1 << most.bit_length() - 1
    while step:
        tried = np.minimum(found + step, most)
        found = np.where(hashes.of(a, tried) == hashes.of(b, tried), tried, found)
        step //= 2
    return found


def sorted_suffixes(text: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that may agree with others, ordered by their first ``length`` bytes, and where a new string begins.

    A sort of the first eight bytes divides the suffixes; those without a
    partner are left out. A mergesort of all divisions at once orders the rest.
    """
    heads = np.lib.stride_tricks.sliding_window_view(text, 8)[places].view(">u8").ravel().astype(np.uint64)
    order = np.argsort(heads, kind="stable")
    first, last = runs_of(heads[order])
    count = last - first + 1
    places, count = places[order][np.repeat(count > 1, count)], count[count > 1]
    low, count = np.repeat(np.cumsum(count) - count, count), np.repeat(count, count)
    hashes, padded, width = PrefixHashes(text), np.append(text, 0), 1
    while len(count) and width < count.max():
        active = np.flatnonzero(count > width)
        begin, size = low[active], count[active]
        block = (active - begin) // width
        other = begin + (block ^ 1) * width  # the run of sorted suffixes to merge with
        after = block % 2 == 1
        left, right = np.minimum(other, begin + size), np.minimum(other + width, begin + size)
        other = left.copy()
        search = np.flatnonzero(left < right)
        while len(search):
            middle = (left[search] + right[search]) // 2
            mine, theirs = places[active[search]], places[middle]
            same_bytes = agreement(hashes, mine, theirs, length)
            ends = same_bytes == length
            less = np.where(ends, after[search], padded[np.minimum(theirs + same_bytes, len(text))] < padded[np.minimum(mine + same_bytes, len(text))])
            left[search] = np.where(less, middle + 1, left[search])
            right[search] = np.where(less, right[search], middle)
            search = search[left[search] < right[search]]
        pair = begin + (block // 2) * 2 * width
        target = pair + (active - begin - block * width) + (left - other)
        merged = places.copy()
        merged[target] = places[active]
        places, width = merged, width * 2
    new = np.ones(len(places), bool)
    for at in range(1, len(places), PIECE):  # the hashes' verdict is checked against the text
        a, b = places[at - 1:at + PIECE - 1], places[at:at + PIECE]
        a = a[:len(b)]
        close = np.flatnonzero(agreement(hashes, a, b, length) == length)
        windows = np.lib.stride_tricks.sliding_window_view(text, length)
        new[at + close] = (windows[a[close]] != windows[b[close]]).any(axis=1)
    return places, new


def repeated_places(bodies: list[bytes], keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of the bodies that a body with a smaller key holds too: number of the body, place in it."""
    text = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(body) for body in bodies])
    begin = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    body = np.repeat(np.arange(len(bodies)), counts)
    places = np.arange(len(body)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[body]
    owner = np.repeat(np.arange(len(bodies)), sizes)
    if not len(places):
        return places, places
    places, new = sorted_suffixes(text, places, length)
    if not len(places):
        return places, places
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(keys[owner[places]], starts)[np.cumsum(new) - 1]
    places = np.sort(places[keys[owner[places]] > least])
    return owner[places], places - begin[owner[places]]


def compare_open(rows: DataFrame, length: int) -> DataFrame:
    """Repeats among stretches of equal anchor: ``key``, ``twin``, ``start`` and ``span``. ``rows`` have their ``body``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def found(table: pa.Table) -> pa.RecordBatch:
            body, place = repeated_places(table.column("body").to_pylist(), table.column("key").to_numpy(), length)
            first, last = runs_of(body, place - np.arange(len(place)))
            row = table.select(["key", "twin", "start"]).take(pa.array(body[first])).combine_chunks()
            start, span = row.column("start").to_numpy() + place[first], place[last] - place[first] + length
            return pa.RecordBatch.from_arrays(
                [*[pa.array(row.column(c).to_numpy()) for c in ("key", "twin")], pa.array(start.astype(np.int32)), pa.array(span.astype(np.int32))],
                names=["key", "twin", "start", "span"])

        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < SORTED:
                continue
            table = pa.Table.from_batches(waiting)
            anchor = table.column("anchor").to_numpy()
            ready = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if ready:
                yield found(table.slice(0, ready))
            waiting = table.slice(ready).to_batches()
            size = sum(b.nbytes for b in waiting)
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    return (rows.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "key", "twin", "start", "body")
            .mapInArrow(compare, "key long, twin int, start int, span int"))


def compare_strings(rows: DataFrame, length: int) -> DataFrame:
    """As ``compare_open``, with every string of a stretch looked up by itself, for anchors of very many stretches."""
    single = rows.select("key", "twin", "start", F.explode(F.sequence(F.lit(0), F.length("body") - length)).alias("at"), "body").select(
        "key", "twin", (F.col("start") + F.col("at")).alias("start"), F.substring("body", F.col("at") + 1, F.lit(length)).alias("string"))
    least = staged(single.groupBy("string").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most"), "first-strings")
    return single.join(least, "string").where("key > least").select("key", "twin", "start", F.lit(length).alias("span"))


@pandas_udf(T.ArrayType(T.IntegerType()))
def joined_spans(starts: pd.Series, spans: pd.Series) -> pd.Series:
    """Starts and ends, in turn, of the runs that overlapping spans form."""
    def join(start: np.ndarray, span: np.ndarray) -> np.ndarray:
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate((start + span)[order])
        new = np.append(True, start[1:] > end[:-1])
        return np.stack([start[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]], 1).ravel()

    return pd.Series([join(*row) for row in zip(starts, spans)])


def repeated_runs(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row (``key``, ``twin``, ``text``) with repeats, their ``runs``: starts and ends in bytes, in turn."""
    judged = staged(judge_stretches(text_stretches(rows, length)), "judged-stretches")
    place = F.struct("anchor", "start", "size")
    wanted = judged.where("open").groupBy(F.col("key").alias("of"), F.col("twin").alias("of_twin")).agg(F.collect_list(place).alias("places"))
    wanted = staged(wanted, "open-stretches")
    bodies = F.transform(F.array(F.encode("text", "utf-8")), lambda whole: F.transform("places", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["start"].alias("start"), F.substring(whole, p["start"] + 1, p["size"]).alias("body"))))[0]
    found = rows.join(wanted, (F.col("key") == F.col("of")) & (F.col("twin") == F.col("of_twin"))).select(
        "key", "twin", F.explode(bodies).alias("b")).select("b.anchor", "key", "twin", "b.start", "b.body")
    found = staged(found, "open-bodies")
    crowded = staged(found.groupBy("anchor").count().where(F.col("count") > GROUP).select("anchor"), "frequent-anchors")
    repeats = (judged.where("not open").select("key", "twin", "start", "span")
               .unionByName(compare_open(found.join(crowded, "anchor", "left_anti"), length))
               .unionByName(compare_strings(found.join(crowded, "anchor", "left_semi"), length)))
    return repeats.groupBy("key", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("span").alias("spans")).select(
        "key", "twin", joined_spans("starts", "spans").alias("runs"))


@pandas_udf(T.BinaryType())
def without_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    def cut(text: str, run: np.ndarray | None) -> bytes:
        body = text.encode()
        if run is None:
            return body
        ends = [0, *run, len(body)]
        return b"".join(body[a:b] for a, b in zip(ends[::2], ends[1::2]))

    return pd.Series([cut(*row) for row in zip(texts, runs)])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``removed``, the runs of bytes that earlier rows hold, and ``kept``, the UTF-8 bytes that remain.

    A byte goes if it lies in a string of ``length`` bytes that a row with a
    smaller ``key``, a whole number, holds as well. ``removed`` lists starts and
    ends in turn, null if nothing goes. A null text is empty. A null key is
    larger than all others; rows with the same key do not remove each other's
    text. Columns called ``removed`` or ``kept`` are replaced.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in ("removed", "kept")])
    body, at, twin = free_names(df, "_body", "_at", "_twin")
    rows = df.withColumns({body: F.coalesce(F.col(text), F.lit("")), at: F.coalesce(F.col(key).cast("long"), F.lit(LAST))})
    # Texts that share a key are told apart by a hash.
    own = F.hash(body)
    shared = rows.groupBy(F.col(at).alias("of")).agg(F.min(own).alias("a"), F.max(own).alias("b")).where("a <> b").select("of")
    rows = rows.join(staged(shared, "shared-keys"), F.col(at) == F.col("of"), "left").withColumn(
        twin, F.when(F.col("of").isNull(), 0).otherwise(own)).drop("of")
    runs = staged(repeated_runs(rows.select(F.col(at).alias("key"), F.col(twin).alias("twin"), F.col(body).alias("text")), length), "repeated-runs")
    runs = runs.select(F.struct("key", "twin").alias("of"), F.col("runs").alias("removed"))
    rows = rows.join(runs, F.struct(F.col(at).alias("key"), F.col(twin).alias("twin")) == F.col("of"), "left")
    return rows.withColumn("kept", without_runs(body, "removed")).select(*[F.col(f"`{c}`") for c in df.columns], "removed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats fifty bytes or more of an earlier one, and a hash of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
        F.coalesce(F.size("removed") / 2, F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
