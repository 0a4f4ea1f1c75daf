"""Ready-made jobs: read a folder of store tables and run one operator.

Each job takes ``(spark, base_dir)`` with the tables stored as
``{base_dir}/{table}.parquet`` and returns a DataFrame. Jobs that write tables
(snapshots, stores, graphs) put them under a fresh folder in the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote.

Where a job's answer can be stated in plain SQL, the module keeps that SQL
beside it as a ``*_SQL`` constant; the tests run it in DuckDB over the same
files and compare.
"""
