"""Stream sources, idempotent batch writes and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dunlin.functions.time import utc_micros

BATCH_BYTES = 64 << 30  # of files that one micro-batch reads at most
CLOCK_SCHEMA = "clock bigint"


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first.

    ``glob`` names files or folders of files there; at least one must exist, so
    a missing table fails. Batches are bounded by bytes unless a number of files is given.
    """
    path = f"{source_dir.rstrip('/')}/{glob}"
    spark.read.schema(schema).parquet(path)  # fails where nothing matches
    bound = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    return spark.readStream.schema(schema).option(*bound).parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing what an earlier try wrote."""
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What ``write_batch`` wrote for one batch, without ``batch_id``; no rows where it wrote none."""
    return read_batches(spark, f"{path}/batch_id={batch_id}", schema)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All committed batches under ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            if schema is not None:
                return spark.createDataFrame([], schema)
            return None
        raise


def advance_clock(spark: SparkSession, batch: DataFrame, clock_dir: str, batch_id: int) -> tuple[int | None, int | None]:
    """The largest receive time of all rows before this batch, and with it; kept per batch, so only the last is read."""
    last = read_batch(spark, clock_dir, batch_id - 1, CLOCK_SCHEMA).first()
    before = last["clock"] if last else None
    now = max((t for t in (before, batch.agg(F.max(utc_micros("recv_time"))).first()[0]) if t is not None), default=None)
    write_batch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), clock_dir, batch_id)
    return before, now
