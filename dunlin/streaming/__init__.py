"""Structured Streaming jobs over arriving log and corpus files.

Every job reads a folder of arriving Parquet files with the declared schema
(``maxFilesPerTrigger`` files per micro-batch), keeps its progress in a
checkpoint under the shared checkpoint folder, and writes each micro-batch
idempotently (dynamic partition overwrite keyed by the batch id, or Spark's
exactly-once file sink), so a restart neither loses nor repeats rows.
``run_available`` runs a query until the files present have been processed.
"""
