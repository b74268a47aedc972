"""ledgerlens: customer and order analytics over two sources, on Spark.

Orders live in a relational server, customers in database files. ledgerlens reads both as
Spark DataFrames, loads raw INSERT batches into them with key checks, joins them, and derives
purchase metrics, monthly revenue and growth, status summaries, tenure and daily value, spend
segments, correlations, engagement scores, coupon lists and statement-log statistics.

Layout:

* ``sources``   - table readers with declared schemas, relational (JDBC) and database-file
  sources, named-source connector, table lifecycle.
* ``functions`` - column expressions shared by the operators (dates, ratios, formatting).
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, joins, ranking, loads).
* ``plans``     - runnable queries and jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental summaries and loads.
"""

__version__ = "0.1.0"
