"""storelytics: Spark-native analytics for an online store.

The library turns raw store exports (relational tables, product documents and
a clickstream) into DataFrames and answers business questions over them with
Spark's DataFrame API: catalog search, order and refund history, carts,
customer recency, clickstream analytics, a purchase graph, sessions, data
quality audits and Structured Streaming jobs.

Layout:
  sources/    reading, writing and loading the store's tables
  functions/  small column-expression helpers shared by the operators
  operators/  DataFrame -> DataFrame operators, one module per subject
  plans/      ready-made jobs that read a folder of tables and run an operator
  streaming/  Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
