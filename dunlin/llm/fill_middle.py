"""Training texts with a part moved to the end, for models that fill in a middle.

A text is cut twice between its units, which are words and single other
characters. An indexable skip list finds both cuts: its lanes hold, for ever
longer stretches of text, how many units and how many code points these have.
A search for the nth unit goes along a lane until the next stretch would pass
it, then down, so it adds up a few widths and reads a few units.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dunlin.operators.numbering import free_names
from dunlin.sources.tables import table_path

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOVED = 90  # percent of the texts that are rearranged
SUFFIX_FIRST = 20  # percent of these that begin with the suffix
STRETCH = 64  # units of the lowest lane's stretches
FAN = 16  # stretches that one of the next lane covers
PIECE = 1 << 16  # code points that are read at a time

RESULT = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])


class UnitIndex:
    """A skip list over the units of a text."""

    def __init__(self, text: str):
        self.text, self.size, marks, letter_before = text, 0, [], False
        for at in range(0, len(text), PIECE):
            points = np.frombuffer(text[at:at + PIECE].encode("utf-32-le"), "<u4")
            letter = (points | 32) - 97 < 26  # unsigned, so smaller numbers are large
            begins = ~letter
            begins[1:] |= ~letter[:-1]
            begins[0] |= not letter_before
            letter_before = letter[-1]
            found = np.flatnonzero(begins) + at
            marks.append(found[-self.size % STRETCH::STRETCH])
            self.size += len(found)
        points = np.diff(np.concatenate([*marks, [len(text)]])).astype(np.int64)
        units = np.full(len(points), STRETCH)
        if len(units):
            units[-1] = self.size - STRETCH * (len(units) - 1)
        self.lanes = [(units.tolist(), points.tolist())]
        while len(units) > FAN:
            units, points = (np.add.reduceat(widths, np.arange(0, len(widths), FAN)) for widths in (units, points))
            self.lanes.append((units.tolist(), points.tolist()))

    def place(self, rank: int) -> int:
        """Where the unit of this rank begins, in code points; the text's length for the rank after the last."""
        node = passed = at = 0
        for units, points in reversed(self.lanes):
            node *= FAN
            while node < len(units) and passed + units[node] <= rank:
                passed, at, node = passed + units[node], at + points[node], node + 1
        for unit in islice(UNIT.finditer(self.text, at), rank - passed):
            at = unit.end()
        return at


def draws(key: str, seed: str) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the key and the seed only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str | None, key: str | None, seed: str) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the text in its new order."""
    text = text or ""
    one, two, moved, order = draws(key or "", seed)
    units = UnitIndex(text)
    if not text or moved % 100 >= MOVED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.size, "plain", None, None, text
    begin, end = (units.place(rank) for rank in sorted((one % (units.size + 1), two % (units.size + 1))))
    before, middle, after = text[:begin], text[begin:end], text[end:]
    if order % 100 < SUFFIX_FIRST:
        return units.size, "spm", begin, end - begin, "".join((SUFFIX, after, PREFIX, before, MIDDLE, middle))
    return units.size, "psm", begin, end - begin, "".join((PREFIX, before, SUFFIX, after, MIDDLE, middle))


def fill_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1") -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the training text.

    ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each
    part after its mark. Some texts stay ``plain``, as do empty ones and those
    that hold a mark; they have no parts. A null text is empty, a null key
    counts as an empty one, and equal rows get equal results. Input columns with
    the names of the new ones are replaced.
    """
    @pandas_udf(RESULT)
    def moved(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([rearranged(*row, seed) for row in zip(texts, keys)], columns=RESULT.names, dtype="object")
        return rows.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    result, = free_names(df, "_result")
    df = df.withColumn(result, moved(F.col(text), F.col(key).cast("string")))
    kept = [F.col(f"`{c}`") for c in df.columns if c != result and c.lower() not in RESULT.names]
    return df.select(*kept, *[F.col(f"{result}.{name}") for name in RESULT.names])


def restored(output: str | Column, form: str | Column) -> Column:
    """The text from which ``fill_middle`` made an output of the given form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    mark = len(MIDDLE)

    def parts(second: str) -> tuple[Column, Column, Column]:
        cut = F.locate(second, output, mark + 1)
        # The first middle mark after the second one is the real one: no part holds a mark.
        rest = F.substr(output, cut + mark)
        middle = F.locate(MIDDLE, rest)
        return F.substr(output, F.lit(mark + 1), cut - mark - 1), F.substr(rest, F.lit(1), middle - 1), F.substr(rest, middle + mark)

    before, after, middle = parts(SUFFIX)
    last, first, center = parts(PREFIX)
    return F.when(form == "psm", F.concat(before, middle, after)).when(form == "spm", F.concat(first, center, last)).otherwise(output)


def fill_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, parts, and hashes of its training text and of the text restored from that."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return fill_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.encode("output", "utf-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restored("output", "form"), "utf-8"), 256).alias("restored_sha256"))
