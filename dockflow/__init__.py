"""dockflow: dock booking punctuality and slot planning on Apache Spark.

The package turns raw exports of a warehouse slot-planning system into a
labelled punctuality feature table, trains classifiers that predict whether a
truck arrives early, on time or late, and assigns trucks to the hourly slots of
many dock plans at once. Every job is a Spark DataFrame plan: the inputs are
tables, the outputs are tables, and nothing whole passes through the driver.

Layout:

* ``sources``   -- typed readers for the export tables and the raw CSV lines.
* ``functions`` -- column expressions (labels, calendar parts, parsing, hashing).
* ``operators`` -- reusable DataFrame operators (joins, top-1 per key, encoding,
  profiling, models, slot assignment).
* ``plans``     -- the named jobs built from those operators; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
