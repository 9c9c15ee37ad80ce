"""dunlin: batch and streaming analytics on Spark DataFrames.

The library covers four families of work:

* relational algebra over raw comma-separated lines (selection, projection,
  set operations, joins and keyed merges),
* sparse matrix products over coordinate text,
* inverted indexes and term statistics over a line-oriented corpus,
* shopping-log analytics (rankings, buyer statistics, warehouse loads,
  streaming rankings) and repeat-buyer classification with Spark ML.

Every operator is a function from DataFrames to a DataFrame built on the
public DataFrame API, so Catalyst plans, prunes and pushes filters down.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
