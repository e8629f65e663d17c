"""kindling: incremental ingestion and layered analytics on Spark DataFrames.

The library turns a daily open-data feed of records into a keyed table and a set of derived layers:

* ``functions``  column expressions (period start, cursor text, blank test, strict casts)
* ``operators``  DataFrame -> DataFrame building blocks (dedup, merge, aggregate, quality checks, profiling)
* ``sources``    readers and writers (CSV pages, versioned catalog tables, a paged remote-dataset connector)
* ``plans``      the fire-incident jobs composed from the operators (ingest, refresh, reports)
* ``streaming``  the same jobs over a feed that arrives as a stream

Every operator is expressed with built-in Spark column expressions so that Catalyst can push filters and
prune columns; only scalars and small check summaries ever reach the Spark driver.
"""

__version__ = "0.1.0"
