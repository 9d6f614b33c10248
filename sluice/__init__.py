"""sluice: ingestion and analytics jobs for files, tables and message streams on Spark.

The package is organised by layer:

* ``sources``   - readers for tables, text, file listings, Avro and message envelopes
* ``sinks``     - writers for tables, text, Avro, JSON lines and message topics
* ``functions`` - column expressions (parsing, trimming, JSON, time)
* ``operators`` - DataFrame -> DataFrame building blocks (joins, CDC, dedup, unpivot)
* ``plans``     - the jobs themselves, each a function of (spark, data directory)
* ``streaming`` - Structured Streaming versions of the jobs that run on streams
"""

__version__ = "0.1.0"
