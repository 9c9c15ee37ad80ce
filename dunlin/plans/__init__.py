"""Named queries and jobs.

Each query is a function ``(spark, tables_dir, ...)`` that reads the tables it
needs from ``tables_dir`` and returns its result as a DataFrame. Jobs that also
write files take the output folder and save mode as keyword arguments. Where
SQL can state a query's answer, a constant ``<NAME>_SQL`` beside the function
holds it (DuckDB dialect, over views named after the tables); the tests
compare the two.
"""
