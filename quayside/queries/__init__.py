"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The jobs hard-code the tables, dates and thresholds used for the bank's extracts; the underlying
operators take all of these as arguments. Jobs that write data accept an optional ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.

Where a job's result can be expressed in SQL, a ``<NAME>_SQL`` constant is defined next to it. This
is a DuckDB reference query over the same tables, which the tests compare the job's output against.
"""
