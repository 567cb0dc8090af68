"""tarmac: flight-operations analytics as composable PySpark DataFrame jobs.

Layers:

* ``tarmac.sources``   typed readers, declared schemas and raw-feed parsing.
* ``tarmac.functions`` Column-expression builders (text, arrays, maps, numbers).
* ``tarmac.operators`` table-in, table-out operators that know nothing of any
  particular table: joins, grouped summaries, windows, set algebra, checks.
* ``tarmac.plans``     the flight-operations jobs, each ``(spark, tables_dir)``.
* ``tarmac.streaming`` the Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
