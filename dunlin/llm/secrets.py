"""Secrets in texts, told apart from widely copied examples by who uses them.

Patterns propose candidates: values assigned to a password-like name, access
keys, long hexadecimal strings, and tokens that mix letters of both cases with
digits. A hash of each value is counted over the whole corpus by distinct
repositories and owners, and by distinct texts, so that a few copies of one
document do not make its secrets look shared. A value that many owners hold, or
many texts of several owners, is an example copied from documentation; any
other varied value is taken for a live credential. Everything runs in the JVM, and only hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.common import count_of, listed, spans_of
from dunlin.operators.numbering import free_names, staged
from dunlin.sources.tables import table_path

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "mixed": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+",
}
NAMED = ["assign", "access", "hex"]
MIN_ASSIGNED = 6
MIN_DISTINCT = 10  # characters that differ, below which a value looks like a placeholder


def varied(value: Column) -> Column:
    """Whether a value looks drawn at random: digits and letters, few repeats."""
    characters = F.size(F.array_distinct(F.split(value, "")))
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (characters >= MIN_DISTINCT)
            & ~F.lower(value).rlike("example|sample|dummy|changeme|placeholder|xxxx"))


def find_candidates(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``candidates``: spans with kind, start, end, value and a hash of the secret part.

    ``mixed`` tokens need letters of both cases and digits, and must not
    overlap a candidate of a named kind. A null text has no candidates.
    """
    body, = free_names(df, "_body")
    df = spans_of(df.withColumn(body, F.coalesce(F.col(text), F.lit(""))), body, PATTERNS)

    def candidate(kind: str, secret) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            secret(s["value"]).alias("value"), F.xxhash64(secret(s["value"])).alias("hash")))

    whole = lambda value: value
    assigned = lambda value: F.regexp_extract(value, ASSIGNED, 1)
    df = df.withColumn("assign", F.filter(candidate("assign", assigned),
                                          lambda s: F.length(s["value"]) >= MIN_ASSIGNED))
    df = df.withColumns({kind: candidate(kind, whole) for kind in ["access", "hex", "mixed"]})
    df = df.withColumn("named", F.concat(*NAMED))
    apart = F.filter("mixed", lambda m: (
        m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]") & m["value"].rlike("[0-9]")
        & ~F.exists("named", lambda n: (n["start"] < m["end"]) & (m["start"] < n["end"]))))
    df = df.withColumn("candidates", F.when(F.size("mixed") > 0, F.concat("named", apart))
                       .otherwise(F.col("named")))
    return df.drop(body, "named", *PATTERNS)


def ownership(candidates: DataFrame, repository: str, owner: str, words: str, value_hash: str = "hash") -> DataFrame:
    """Per hash: distinct ``repositories`` and ``owners`` over the whole corpus, ``texts`` and ``authors``.

    Texts with the same ``words`` count once, for one of their owners;
    ``authors`` are the owners that then remain.
    Counts are combined before every shuffle, so a value copied into a third
    of all repositories adds one row per task. Null owners count as one owner.
    """
    def counted(pairs: DataFrame, held: str, holders: str) -> DataFrame:
        return (pairs.groupBy(value_hash, owner).agg(F.count("*").alias("held"))
                .groupBy(value_hash).agg(F.sum("held").alias(held), F.count("*").alias(holders)))

    texts = candidates.groupBy(value_hash, words).agg(F.min(owner).alias(owner))
    return counted(candidates.select(value_hash, owner, repository).distinct(), "repositories", "owners").join(
        counted(texts, "texts", "authors"), value_hash)


def scan(df: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
         max_owners: int = 3, max_texts: int = 3) -> DataFrame:
    """Every row's candidates, each with how widely its value is held and a verdict.

    Returns ``repository``, ``owner`` and ``candidates``, an array in text
    order of kind, start, end, hash, repositories, owners, ``live`` and
    ``copied``. A value is copied if more than ``max_owners`` owners hold it,
    or more than ``max_texts`` different texts of two or more owners. A varied
    value that is not copied is live. One row per input row, also for repeated
    rows and null texts. Secrets themselves are not returned.
    """
    slim = df.select(F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                     F.col(text).alias("text"))
    words = F.xxhash64(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")))
    found = find_candidates(slim).select(
        F.monotonically_increasing_id().alias("row"), "repository", "owner",
        F.when(F.size("candidates") > 0, words).alias("words"),
        F.transform("candidates", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["hash"].alias("hash"), varied(s["value"]).alias("varied"))).alias("candidates"))
    found = staged(found, "secret-candidates")
    single = found.select("row", "repository", "owner", "words", F.explode("candidates").alias("c"))
    single = single.select("row", "repository", "owner", "words", "c", F.col("c.hash").alias("hash"))
    copied = (F.col("owners") > max_owners) | (F.col("authors") > 1) & (F.col("texts") > max_texts)
    # Written first, so that Spark can divide the places of a widely copied value among tasks.
    held = staged(ownership(single, "repository", "owner", "words").withColumn("copied", copied), "secret-owners")
    judged = single.join(held, "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(
            "c.start", "c.end", "c.kind", "hash", "repositories", "owners",
            (F.col("c.varied") & ~F.col("copied")).alias("live"), "copied"))).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.join(judged, "row", "left").select(
        F.col("repository").alias(repository), F.col("owner").alias(owner),
        F.coalesce("judged", none).alias("candidates"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; its source counts as the owner, the document as the repository.

    The named kinds are always reported. ``mixed`` tokens are added where the
    corpus does not show them to be copied. ``n_live`` and ``n_copied`` tell
    how many of all spans are live-looking and how many are copied examples.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)])
    found = scan(docs).withColumn("all", F.array_sort(F.transform(
        F.filter("candidates", lambda s: s["kind"].isin(NAMED) | s["live"]),
        lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"),
                           s["end"].alias("end"), s["kind"].alias("kind"), s["live"].alias("live"),
                           s["copied"].alias("copied")))))
    named = F.filter("all", lambda s: s["kind"].isin(NAMED))
    count = lambda kept: F.size(F.filter("all", kept)).cast("long")
    return found.select(
        "doc_id", *[count_of("all", kind).alias(f"n_{kind}") for kind in NAMED],
        F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: s["copied"]).alias("n_copied"))
