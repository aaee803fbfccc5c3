"""tarmac: clean, enrich and summarise air-travel passenger records with Spark.

Batch and streaming jobs share one set of DataFrame operators:

* ``tarmac.sources``   - landing CSV files, the line table, the country lookup,
  the topic and the ingest feed.
* ``tarmac.functions`` - Column expressions: date parsing, JSON encoding and
  decoding, marker colours, labels and popups.
* ``tarmac.operators`` - DataFrame -> DataFrame steps: dedup, null dropping,
  country joins, status counts, running counters, record clustering.
* ``tarmac.sinks``     - CSV, topic, HTTP and versioned-table writers.
* ``tarmac.streaming`` - Structured Streaming jobs and the run-to-completion
  helper used to read a stream's final table.
* ``tarmac.plans``     - the end-to-end jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__all__ = ["schemas"]
