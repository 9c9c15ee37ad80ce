"""Repeatable stratified sampling of the activity log.

Each eligible row is kept when a hash of the seed and the row's identity falls
below its stratum's fraction. For a Parquet table the identity is the file's
path from the table's folder on and the row's position in that file (``_metadata.row_index``), so the
sample is the same however the files are split into tasks, and re-delivered
copies (different positions) are drawn independently. One map-only pass, no
shuffle. Frames that do not come straight from files fall back to Spark's
``sampleBy``, which is repeatable for an unchanged partitioning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.actions import VALID_ACTIONS, is_valid_action
from dunlin.functions.hashing import unit_hash


def _with_row_identity(df: DataFrame) -> DataFrame | None:
    try:
        return df.withColumn("_file", F.regexp_extract("_metadata.file_path", r"[^/]*\.parquet(/.*)?$", 0)).withColumn("_row", F.col("_metadata.row_index"))
    except AnalysisException:
        return None


def sample_by_action(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    eligible = log.filter(is_valid_action())
    identified = _with_row_identity(eligible)
    if identified is None:
        return eligible.sampleBy("action", {code: fraction for code in VALID_ACTIONS}, seed)
    fractions = F.create_map(*[x for code in VALID_ACTIONS for x in (F.lit(code), F.lit(float(fraction)))])
    keep = unit_hash(seed, "_file", "_row") < F.element_at(fractions, F.col("action"))
    return identified.filter(keep).drop("_file", "_row")
