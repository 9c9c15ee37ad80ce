"""Small document tables for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for columns of their own.
CLASHING = ["_digest", "_place", "_key_hash", "key", "digest", "shard", "slot", "curve", "kind", "personal", "assign",
            "fingerprint", "component_id", "failures", "copies", "piece", "row"]


def documents(spark: SparkSession, texts: list[tuple], clashing: bool = False) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source), with extra columns named like the operators' own if asked."""
    rows = [(i, text, "en", source[0] if source else "a", None) for i, text, *source in texts]
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.selectExpr("*", *[f"'extra' as `{name}`" for name in CLASHING]) if clashing else df


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and long texts, ties, repeated rows, and clashing names."""
    prose = " ".join(random.Random(3).choices([f"word{i}" for i in range(500)], k=60))
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, prose, "a"), (4, prose, "a"), (5, prose, None),
            (None, prose, "b"), (None, None, "b"), (None, "other " + prose, "b"), (6, "x" * 100_000, "b"), (7, prose + " end", "c"),
            (8, "emoji \U0001f600 " * 5_000, "c"), (9, "one", "c"), (9, "two", "c")]
    return documents(spark, rows, clashing=True).union(
        documents(spark, [(None, None, None)], clashing=True).selectExpr(
            *["cast(null as string) as lang" if c == "lang" else f"`{c}`" for c in documents(spark, [], clashing=True).columns]))
