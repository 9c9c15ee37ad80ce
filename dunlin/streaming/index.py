"""Keeping the inverted index current while document files arrive.

Each micro-batch of corpus lines is counted into ``(term, doc, tf)`` rows and
written under its batch id; a replayed batch rewrites its own rows, so a
restart never indexes a document twice. The stored long form is the index:
postings are assembled from it on read, summing per (term, doc) so a document
cut across batches still gets one posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.text import inverted_index, term_frequency
from dunlin.session import run_folder
from dunlin.sources.tables import CORPUS_LINES_SCHEMA
from dunlin.streaming.common import file_stream, read_batches, run_available, write_batch


def index_stream(spark: SparkSession, source_dir: str, tf_dir: str, checkpoint_dir: str,
                 glob: str = "corpus_lines*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, CORPUS_LINES_SCHEMA, glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(term_frequency(batch), tf_dir, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)
    stored = read_batches(spark, tf_dir, "term string, doc string, tf bigint, batch_id int")
    tf = stored.groupBy("term", "doc").agg(F.sum("tf").cast("long").alias("tf"))
    return inverted_index(tf)


def stream_index_update(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The inverted index over the streamed corpus files."""
    root = out_root or run_folder(spark, "stream_index_update")
    return index_stream(spark, tables_dir, f"{root}/term_frequency", f"{root}/checkpoint")
