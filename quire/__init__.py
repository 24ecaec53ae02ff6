"""quire: scholarly-paper metadata analytics on Spark.

The package turns raw paper-metadata snapshots and JSON Lines feed deliveries
into an enriched, keyed paper store, and runs quality scores, facets, BM25
search and collaboration analyses over it. Every job is a DataFrame plan;
nothing collects paper rows to the driver.

Layout:

* ``functions``  column-expression builders (text, dates, authors, JSON)
* ``sources``    readers for tables, JSON Lines and JSON arrays; file sinks
* ``operators``  DataFrame -> DataFrame building blocks (filters, enrichment,
                 quality, store, search, analytics, run log)
* ``plans``      end-to-end batch jobs that take ``(spark, data_dir)``
* ``streaming``  Structured Streaming ingest of feed deliveries
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
