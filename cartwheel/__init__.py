"""cartwheel: cleaning customer records and analysing purchases with Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators:

* ``cartwheel.sources``    reading and writing Parquet, JSON Lines, CSV and the
                           product catalog document.
* ``cartwheel.functions``  Column builders: strict JSON field reads, calendar
                           days, the six record validity rules, purchase parsing.
* ``cartwheel.operators``  profiling, cleaning, catalog indexing, enrichment,
                           basket and item analytics, sketches and models.
* ``cartwheel.plans``      runnable jobs over a folder of tables.
* ``cartwheel.streaming``  the same work as Structured Streaming queries.
"""

__version__ = "0.1.0"
