"""Streaming ingest of the activity log into the date-partitioned warehouse table.

Each micro-batch is checked row by row: rows missing a field the log always
carries (ids, action, timestamps) do not fit the declared schema and are
rejected; rows with an action code other than the four actions are
quarantined; the rest are appended to the table, partitioned by
``event_date`` with a ``batch_id`` sub-partition. A replayed batch overwrites
its own sub-partitions, so across a stop and restart no row is lost or
written twice. Late rows are kept whatever their delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import is_invalid_action
from dunlin.functions.time import utc_date
from dunlin.session import run_folder
from dunlin.sources.tables import USER_LOG_COLUMNS, USER_LOG_SCHEMA
from dunlin.sources.warehouse import WAREHOUSE_COLUMNS
from dunlin.streaming.common import file_stream, read_batches, run_available, write_batch

REQUIRED = ("user_id", "item_id", "cat_id", "merchant_id", "action", "event_time", "recv_time")


def ingest_log_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      quarantine_dir: str, glob: str = "user_log*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        fits = F.lit(True)
        for column in REQUIRED:
            fits = fits & F.col(column).isNotNull()
        reason = (F.when(~fits, F.lit("missing required field"))
                  .when(is_invalid_action(), F.lit("invalid action code")))
        judged = batch.withColumn("reason", reason).cache()
        write_batch(judged.filter(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        good = (judged.filter(F.col("reason").isNull()).select(*USER_LOG_COLUMNS)
                .withColumn("event_date", utc_date("event_time")))
        write_batch(good, table_dir, batch_id, ("event_date",))
        judged.unpersist()

    query = (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)
    table = read_batches(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], USER_LOG_SCHEMA).withColumn("event_date", F.lit(None).cast("date"))
    return table.select(*WAREHOUSE_COLUMNS)


def stream_log_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                      checkpoint_dir: str | None = None, quarantine_dir: str | None = None,
                      glob: str = "user_log*.parquet") -> DataFrame:
    """Stream the log files of ``tables_dir`` into the warehouse table; returns the table."""
    root = run_folder(spark, "stream_log_ingest")
    return ingest_log_stream(spark, tables_dir, table_dir or f"{root}/table",
                             checkpoint_dir or f"{root}/checkpoint", quarantine_dir or f"{root}/quarantine", glob)
