"""A stored text index that answers phrases and ranked searches without the corpus.

Documents are numbered by length and cut into blocks of equal number. The index
holds every place of every term, one row each and sorted by term, so that no row
or task grows with a frequent term. Beside that it keeps the best score that each
term gives any document of a block, and per term the tenth best score in the whole
corpus. A ranked search first adds up the best scores of its terms in each block.
The most promising blocks, and the tenth best score of each single term, tell what
the tenth document reaches at least. A block that stays below that is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.functions.text import tokens
from dunlin.operators.numbering import number_rows, staged
from dunlin.operators.ranking import top_k

BEST = 10  # documents that a ranked search returns
BLOCK = 256  # documents
TRIED = 2  # blocks per query that are read to find how good the tenth document is at least
ROUNDING = 0.000001  # scores are compared after rounding
TOKENS_PER_TASK = 1_000_000  # that one task sorts, about 100 MB


def placed_tokens(corpus: DataFrame, documents: DataFrame, tasks: int) -> DataFrame:
    """Every token with its place in its document, from 0, and its line: (term, block, number, length, at, line).

    Lines are brought together and sorted as text, which is much smaller than their tokens.
    """
    before = Window.partitionBy("doc").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    lines = corpus.select("doc", "line_no", "text").repartition(tasks, "doc").sortWithinPartitions("doc", "line_no")
    lines = lines.select("doc", "line_no", tokens("text").alias("found"))
    lines = lines.withColumn("begin", F.coalesce(F.sum(F.size("found")).over(before), F.lit(0))).join(documents, "doc")
    return lines.select("block", "number", "length", "line_no", "begin", F.posexplode("found").alias("i", "term")).select(
        "term", "block", "number", "length", (F.col("begin") + F.col("i")).cast("int").alias("at"), F.col("line_no").alias("line"))


def term_rarity(documents: Column, df: Column) -> Column:
    """How much a term counts: more if few documents have it."""
    return F.ln(1 + (documents - df + 0.5) / (df + 0.5))


def term_score(tf: Column, length: Column, mean: Column) -> Column:
    """What a term adds to a document's score, times its rarity: short documents count more."""
    return 2.2 * tf / (tf + 0.3 + 0.9 * length / mean)


def store_index(corpus: DataFrame, folder: str, block: int = BLOCK) -> None:
    """Write the index of a corpus (doc, line_no, text) to a new folder.

    ``documents`` has the number of each document, and ``places`` every place of
    each term; the first one in a document has the term's score there. ``chunks``
    has the best score per term and block. These scores are still to be multiplied
    by the term's rarity, which ``terms`` has with the tenth best score of each term.
    """
    spark = corpus.sparkSession
    lengths = corpus.groupBy("doc").agg(F.coalesce(F.sum(F.size(tokens("text"))), F.lit(0)).alias("length"))
    number_rows(lengths, [], ["length", "doc"], "number", "document-lengths").write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    totals = documents.agg(F.count("*").cast("double").alias("documents"), F.avg("length").alias("mean"), F.sum("length").alias("tokens")).first()
    tasks = (totals["tokens"] or 0) // TOKENS_PER_TASK + 1

    placed = placed_tokens(corpus, documents.withColumn("block", F.floor(F.col("number") / block)), tasks)
    in_document = Window.partitionBy("term", "block", "number").orderBy("at")
    tf = F.count("*").over(in_document.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    places = placed.repartition(tasks, "term", "block").select(
        "term", "block", "number", "length", "at", "line", tf.alias("tf"), F.row_number().over(in_document).alias("nth"))
    score = F.when(F.col("nth") == 1, term_score(F.col("tf"), F.col("length"), F.lit(totals["mean"])))
    places.select("term", "block", "number", "at", "line", score.alias("score")).write.parquet(f"{folder}/places")

    scored = spark.read.parquet(f"{folder}/places").where("score IS NOT NULL")
    scored.groupBy("term", "block").agg(F.max("score").alias("best"), F.count("*").alias("found")).write.parquet(f"{folder}/chunks")
    df = spark.read.parquet(f"{folder}/chunks").groupBy("term").agg(F.sum("found").alias("df"))
    tenth = top_k(scored.select("term", "score"), ["term"], [F.desc("score")], BEST).where(F.col("rank") == BEST)
    rarity = term_rarity(F.lit(totals["documents"]), F.col("df"))
    df.join(tenth, "term", "left").select("term", rarity.alias("rarity"), (rarity * F.col("score")).alias("tenth")).write.parquet(f"{folder}/terms")


def stored_rows(spark: SparkSession, folder: str, table: str, asked: Sequence[str]) -> DataFrame:
    """The rows of a stored table for the words of some phrases or queries; others are left out while reading."""
    words = spark.createDataFrame([(text,) for text in asked], "text string").select(F.explode(tokens("text")).alias("term")).distinct()
    return spark.read.parquet(f"{folder}/{table}").where(F.col("term").isin([row["term"] for row in words.collect()]))


def block_scores(places: DataFrame, blocks: DataFrame) -> DataFrame:
    """(query, number, score) for the documents of some blocks (query, term, rarity, block)."""
    scored = places.where("score IS NOT NULL").select("term", "block", "number", "score")
    found = blocks.join(scored, ["term", "block"])
    return found.groupBy("query", "number").agg(F.round(F.sum(F.col("rarity") * F.col("score")), 6).alias("score"))


def needed_blocks(spark: SparkSession, folder: str, queries: Sequence[str]) -> DataFrame:
    """The chunks that can hold one of a query's best documents: (query, term, rarity, block)."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(tokens("query"))).alias("term"))
    asked = asked.join(stored_rows(spark, folder, "terms", queries), "term")
    blocks = asked.join(stored_rows(spark, folder, "chunks", queries), "term")
    blocks = staged(blocks.select("query", "term", "rarity", "block", (F.col("rarity") * F.col("best")).alias("best")), "asked-blocks")
    reach = blocks.groupBy("query", "block").agg(F.sum("best").alias("most"))
    # Two bounds that ten documents reach: the tenth best of any one term, and of the most promising blocks.
    single = asked.select("query", F.col("tenth").alias("least"))
    tried = top_k(reach, ["query"], [F.desc("most"), F.asc("block")], TRIED).select("query", "block")
    tried = block_scores(stored_rows(spark, folder, "places", queries), blocks.join(tried, ["query", "block"]))
    tenth = top_k(tried, ["query"], [F.desc("score")], BEST).where(F.col("rank") == BEST).select("query", F.col("score").alias("least"))
    least = single.unionByName(tenth).groupBy("query").agg(F.max("least").alias("least"))
    reach = reach.join(least, "query", "left").where(F.col("least").isNull() | (F.col("most") >= F.col("least") - ROUNDING))
    return blocks.select("query", "term", "rarity", "block").join(reach.select("query", "block"), ["query", "block"])


def ranked_search(spark: SparkSession, folder: str, queries: Sequence[str]) -> DataFrame:
    """The ten best documents of each query: (query, rank, doc, score); ties go by document name."""
    scores = block_scores(stored_rows(spark, folder, "places", queries), needed_blocks(spark, folder, queries))
    scores = scores.join(spark.read.parquet(f"{folder}/documents").select("number", "doc"), "number")
    return top_k(scores, ["query"], [F.desc("score"), F.asc("doc")], BEST).select("query", "rank", "doc", "score")


def phrase_search(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """Documents that hold a phrase word for word: (phrase, doc, occurrences, first_line).

    Occurrences may overlap and run on into following lines.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.size(tokens("phrase")).alias("words"), F.posexplode(tokens("phrase")).alias("i", "term"))
    places = stored_rows(spark, folder, "places", phrases).select("term", "number", "at", "line")
    # A phrase starts wherever each of its words stands as far on as in the phrase.
    starts = places.join(F.broadcast(asked), "term").groupBy("phrase", "words", "number", (F.col("at") - F.col("i")).alias("start")).agg(
        F.count("*").alias("found"), F.max(F.when(F.col("i") == 0, F.col("line"))).alias("line"))
    found = starts.where("found = words").groupBy("phrase", "number").agg(
        F.count("*").alias("occurrences"), F.min_by("line", "start").alias("first_line"))
    documents = spark.read.parquet(f"{folder}/documents").select("number", "doc")
    return found.join(documents, "number").select("phrase", "doc", "occurrences", "first_line")
