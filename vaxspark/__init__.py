"""Influenza vaccination coverage and outcomes analytics on Apache Spark.

The library reads dose registry rows, hospital admission rows and death
certificates, prepares them with native Spark expressions, and relates doses
to outcomes by state and month.  Every operator is a ``DataFrame -> DataFrame``
function, so plans stay lazy and Catalyst sees the whole query.

Subpackages:

* ``vaxspark.functions`` - column expressions (parsing, labels, predicates).
* ``vaxspark.sources`` - scans and sinks for raw folders, the prepared store
  and the results CSV files.
* ``vaxspark.operators`` - filters, enrichment, aggregates, joins, statistics.
* ``vaxspark.plans`` - end-to-end jobs and per-query entry points over a
  folder of landed tables.
* ``vaxspark.streaming`` - Structured Streaming versions of the crosstab.
"""

__version__ = "0.1.0"
