"""Quality rules kept as a ledger of failure bits, so policies can change without a new scan.

Texts are measured once. Each rule tests the measurements and owns one bit;
a row of the ledger holds the measurements and the bits of all rules it fails.
A policy is a named set of rules: applying one, or asking what each of its
rules removes that no other does, only compares bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from dunlin.operators.numbering import free_names
from dunlin.sources.tables import table_path

WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

# Every rule: its bit, and the measurements that fail it. Bits are never given to another rule.
RULES = {
    "few_words": (0, lambda m: m["n_words"] < 20),
    "repeated_passages": (1, lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    "symbols": (2, lambda m: 5 * m["n_symbols"] > m["n_words"]),
    "capitals": (3, lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"]),
    "repeated_lines": (4, lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    "long_words": (5, lambda m: m["word_chars"] > 20 * m["n_words"]),
}
# long_words is measured but in no policy: it would reject languages written without spaces.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "prose-1": ["few_words", "repeated_passages", "symbols", "capitals", "repeated_lines"],
}
CURRENT = "prose-1"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
    order = np.argsort(hashes, kind="stable")
    alike = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if not len(alike):
        return 0
    left, right = order[alike], order[alike + 1]
    equal = np.ones(len(alike), bool)
    for i in range(window):
        equal &= ids[left + i] == ids[right + i]
    starts = np.union1d(left[equal], right[equal])
    depth = np.zeros(len(words) + 1, np.int64)
    depth[starts] += 1
    depth[starts + window] -= 1
    return int((np.cumsum(depth) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; null has none."""
    raw = (text or "").encode()
    words = raw.split()  # of bytes: splits at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            len(raw) - len(raw.translate(None, CAPITALS)))


@pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES)


def bits_of(rules: list[str]) -> int:
    return sum(1 << RULES[rule][0] for rule in rules)


def with_ledger(df: DataFrame, text: str, measured: str, failures: str) -> DataFrame:
    """Add the measurements (a struct) and the bits of every rule that the text fails."""
    df = df.withColumn(measured, measure(text))
    bits = [F.when(fails(F.col(measured)), 1 << bit).otherwise(0) for bit, fails in RULES.values()]
    return df.withColumn(failures, sum(bits, F.lit(0)).cast("long"))


def passes(failures: str | Column, policy: str = CURRENT) -> Column:
    """Whether a row fails no rule of the policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(bits_of(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT, failures: str = "failures") -> DataFrame:
    """Per rule of a policy: rows that ``failed`` it, and rows that ``only`` this rule removes.

    Rows are first counted per combination of bits, of which there are few.
    """
    mask = bits_of(POLICIES[policy])
    counts = ledger.groupBy(F.col(failures).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits_of([rule])).cast("long").alias("bit"))
                                for rule in POLICIES[policy]]))
    counts = counts.select("bits", "n", rules.alias("r"))
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return counts.groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(has, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only"))


def keep_good(df: DataFrame, text: str = "text", policy: str = CURRENT) -> DataFrame:
    """The rows whose text passes the policy, with their own columns. Null and empty texts go."""
    measured, failures = free_names(df, "_measured", "_failures")
    return with_ledger(df, text, measured, failures).where(passes(failures, policy)).drop(measured, failures)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base rules and of the current policy."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    ledger = with_ledger(docs, "text", "m", "failures")
    return ledger.select(
        "doc_id", *[F.col(f"m.{name}") for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("failures", "base")).alias("base_failed"), passes("failures").alias("kept"),
        "failures", "m.n_lines", "m.n_capitals")
