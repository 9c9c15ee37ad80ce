"""Tokenization, term statistics and inverted indexes over a line corpus.

The corpus is a DataFrame ``(doc, line_no, text)``: one row per line of a
document file. Tokens are maximal runs of non-whitespace (see
``dunlin.functions.text``). ``term_frequency`` is the long form of the index,
``(term, doc, tf)``; it is exact under any partitioning because counting is an
ordinary aggregation, combined map-side. ``inverted_index`` gathers each
term's postings into one sorted array; that array grows with the number of
documents holding the term, so for very large corpora the long form is the
one to store and query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.numbering import number_rows

from dunlin.functions.text import tokens
from dunlin.operators.ranking import top_k


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(doc, line_no, pos, term)`` with 1-based ``pos``."""
    exploded = corpus.select("doc", "line_no", F.posexplode(tokens("text")).alias("pos0", "term"))
    return exploded.select("doc", "line_no", (F.col("pos0") + 1).alias("pos"), "term")


def term_frequency(corpus: DataFrame) -> DataFrame:
    """``(term, doc, tf)``: occurrences of each term in each document, repeated lines included."""
    terms = corpus.select("doc", F.explode(tokens("text")).alias("term"))
    return terms.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def render_postings(term: str = "term", postings: str = "postings"):
    """The index line: the term, a tab, then ``<tf,doc> `` per posting."""
    each = F.transform(F.col(postings), lambda p: F.format_string("<%d,%s> ", p["tf"], p["doc"]))
    return F.concat(F.col(term), F.lit("\t"), F.array_join(each, ""))


def inverted_index(tf: DataFrame) -> DataFrame:
    """One row per term: postings ``(tf, doc)`` ordered by tf then doc, and the rendered line."""
    grouped = tf.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("tf", "doc"))).alias("postings"))
    return grouped.select("term", "postings", render_postings().alias("line"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Per term: documents containing it (``df``) and total occurrences (``cf``)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


def top_terms(tf: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms with most occurrences, ties by term, ranked 1..k."""
    ranked = top_k(document_frequency(tf), [], [F.desc("cf"), F.asc("term")], k)
    return ranked.select("rank", "term", "cf", "df")


def document_keywords(tf: DataFrame, documents: int, k: int = 10) -> DataFrame:
    """Per document, the ``k`` terms with the largest ``tf * ln(documents / df)``, rounded to six decimals."""
    df = document_frequency(tf).select("term", "df")
    weight = F.round(F.col("tf") * F.ln(F.lit(float(documents)) / F.col("df")), 6).alias("weight")
    weighted = tf.join(df, "term").select("doc", "term", weight)
    return top_k(weighted, ["doc"], [F.desc("weight"), F.asc("term")], k).select("doc", "rank", "term", "weight")


def document_token_stats(corpus: DataFrame) -> DataFrame:
    """Per document: lines, empty lines, token occurrences and distinct terms.

    One scan: each line yields a marker row (null term) carrying its line
    counts plus one row per token; grouping by (doc, term) then by doc gives
    every statistic.
    """
    per_line = corpus.select("doc", tokens("text").alias("t"))
    rows = per_line.select("doc", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("t"))).alias("term"),
                           (F.size("t") == 0).alias("empty"))
    per_term = rows.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("c"),
                                                F.count_if(F.col("empty")).alias("e"))
    marker = F.col("term").isNull()
    return per_term.groupBy("doc").agg(
        F.coalesce(F.sum(F.when(marker, F.col("c"))), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(marker, F.col("e"))), F.lit(0)).cast("long").alias("empty_lines"),
        F.coalesce(F.sum(F.when(~marker, F.col("c"))), F.lit(0)).cast("long").alias("tokens"),
        F.count("term").alias("distinct_terms"))


def conjunctive_search(tf: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Documents containing every query term, with the smallest and the summed tf."""
    wanted = sorted(set(terms))
    if not wanted:
        raise ValueError("a search needs at least one term")
    hits = tf.filter(F.col("term").isin(*wanted))
    return (hits.groupBy("doc")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("tf").alias("min_tf"), F.sum("tf").cast("long").alias("total_tf"))
            .filter(F.col("_n") == len(wanted)).drop("_n"))


def document_fingerprints(corpus: DataFrame) -> DataFrame:
    """Per document, an order-aware fingerprint of its lines, built without gathering them.

    Each line is hashed with its line number and the 64-bit hashes are summed
    in two 32-bit halves, so the fingerprint is an ordinary aggregate.
    """
    h = F.xxhash64("line_no", "text")
    low = h.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(h, 32)
    return corpus.groupBy("doc").agg(F.count(F.lit(1)).alias("lines"), F.sum(low).alias("h1"), F.sum(high).alias("h2"),
                                     F.bool_or(F.col("text") != "").alias("has_text"))


def duplicate_documents(corpus: DataFrame) -> DataFrame:
    """Documents whose lines equal another document's, line for line.

    Documents without any text are left out. One row per such document: ``first_doc`` (the smallest name with the same
    content) and ``copies`` (documents with that content).
    """
    prints = document_fingerprints(corpus).filter("has_text")
    groups = (prints.groupBy("lines", "h1", "h2")
              .agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    return prints.join(groups, ["lines", "h1", "h2"]).select("doc", "first_doc", "copies")


def inverted_index_chunks(tf: DataFrame, length: int = 100) -> DataFrame:
    """The postings of each term in ordered chunks of ``length``, the last one shorter.

    Postings are numbered within their term by a range sort over all terms, so
    no step gathers a frequent term. Chunks of a term, counted from 1, give
    its full posting list when read in order.
    """
    placed = number_rows(tf, ["term"], ["tf", "doc"], "place", "postings")
    chunk = (F.floor(F.col("place") / length) + 1).cast("int").alias("chunk")
    return placed.groupBy("term", chunk).agg(F.sort_array(F.collect_list(F.struct("tf", "doc"))).alias("postings"))
