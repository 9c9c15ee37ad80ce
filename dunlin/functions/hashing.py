"""Repeatable pseudo-random draws from row content.

``unit_hash(seed, cols...)`` maps the seed and the values to a number in
[0, 1). It depends only on those values, never on partitioning or row order,
so a split or a thinning drawn from it is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def unit_hash(seed: int, *cols: str | Column) -> Column:
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))
