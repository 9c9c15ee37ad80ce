"""Per-province top-k rankings kept current while the log streams in.

A streaming aggregation counts rows per (province, item) in the state store
and, in update mode, hands each micro-batch the groups whose totals changed.
Counts only grow, so the new top k of a province is the top k of its previous
top k together with the changed groups: an item that did not change and was
not in the previous top k is still beaten by all of those. Each batch
therefore publishes an exact ranking from at most k rows per province plus
the batch's changes, never rescanning the counts. Rankings are written per
batch id (a replay rewrites its own); the latest batch is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_PURCHASE, is_action, is_valid_action
from dunlin.operators.ranking import top_k
from dunlin.session import run_folder
from dunlin.sources.tables import USER_LOG_SCHEMA
from dunlin.streaming.common import file_stream, read_batch, read_batches, run_available, write_batch

RANKING_SCHEMA = "province string, rank int, item_id bigint, n bigint"


def latest_ranking(spark: SparkSession, rank_dir: str) -> DataFrame | None:
    rankings = read_batches(spark, rank_dir)
    if rankings is None:
        return None
    newest = rankings.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return rankings.filter(F.col("batch_id") == newest).drop("batch_id")


def stream_top_items(spark: SparkSession, source_dir: str, rank_dir: str, checkpoint_dir: str,
                     rows: Column, k: int = 10, glob: str = "user_log*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-province top ``k`` items over the rows selected by ``rows``."""
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)
    counts = (stream.filter(rows & F.col("province").isNotNull())
              .groupBy("province", "item_id").agg(F.count(F.lit(1)).alias("n")))

    def publish(changed: DataFrame, batch_id: int) -> None:
        candidates = changed.select("province", "item_id", "n")
        previous = read_batch(spark, rank_dir, batch_id - 1, RANKING_SCHEMA)
        candidates = (candidates.unionByName(previous.select("province", "item_id", "n"))
                      .groupBy("province", "item_id").agg(F.max("n").alias("n")))
        ranking = top_k(candidates, ["province"], [F.desc("n"), F.asc("item_id")], k)
        write_batch(ranking.select("province", "rank", "item_id", "n"), rank_dir, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_available(query)
    current = latest_ranking(spark, rank_dir)
    if current is None:
        return spark.createDataFrame([], RANKING_SCHEMA).select("province", "rank", "item_id", "n")
    return current.select("province", "rank", "item_id", "n")


def stream_sales_top_items(spark: SparkSession, tables_dir: str, rank_dir: str | None = None,
                           checkpoint_dir: str | None = None, k: int = 10) -> DataFrame:
    """The per-province top ten purchased products, kept current over the streamed log."""
    root = run_folder(spark, "stream_sales_top_items")
    return stream_top_items(spark, tables_dir, rank_dir or f"{root}/rankings", checkpoint_dir or f"{root}/checkpoint",
                            is_action(ACTION_PURCHASE), k)


def stream_attention_top_items(spark: SparkSession, tables_dir: str, rank_dir: str | None = None,
                               checkpoint_dir: str | None = None, k: int = 10) -> DataFrame:
    """The per-province top ten products by views, cart adds, purchases and follows."""
    root = run_folder(spark, "stream_attention_top_items")
    return stream_top_items(spark, tables_dir, rank_dir or f"{root}/rankings", checkpoint_dir or f"{root}/checkpoint",
                            is_valid_action(), k)
