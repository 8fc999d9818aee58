"""Named queries: functions that take ``(spark, tables)`` and read a folder of migration tables.

:mod:`sensorferry.sources.tables` lists the tables in that folder. Each query runs a job or report
with the default settings and returns the result. Job output is written to a new folder under
``spark.checkpoint.dir``; call the job directly to choose the output location.

Where a query can be expressed in SQL, the matching ``_sql`` module provides a DuckDB reference
implementation for the tests.
"""
