"""streamwise: retail purchase and stock-trade event analytics on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions that run on
batch tables and, where Spark allows, on Structured Streaming DataFrames:

* ``schemas``    explicit schemas of the landed tables
* ``functions``  column expressions (card masking, currency, event times, JSON formats)
* ``sources``    reading landed topic tables, topic streams, JDBC tables, and sinks
* ``operators``  relational building blocks (dedup, keyed ordered scans, joins, ranking)
* ``plans``      the named jobs: one function ``(spark, base_dir) -> DataFrame`` each
* ``streaming``  continuous versions of the stateful jobs, with checkpointed state
"""

__version__ = "0.1.0"
