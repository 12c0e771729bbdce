"""tidemark: event-stream and application-activity analytics on Spark.

The package is organised as:

* ``sources``   -- typed loaders for the raw event tables and the text feeds
* ``functions`` -- column expressions shared by the operators (units, time
                   buckets, text terms, address parsing, reference lists)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ordered scans,
                   watermarks, windows, as-of joins, rankings, search, ...)
* ``plans``     -- whole jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming forms of the jobs and their sinks
"""

__version__ = "0.1.0"
