"""fieldwork: Spark-native jobs for item similarity, land-change modelling and raster tile pyramids.

Every operator is a function from DataFrames to a DataFrame. Operators take the caller's
SparkSession (or DataFrames built from it) and never create a session of their own.

Subpackages:

- ``sources``: readers and writers for the input tables, text drops, CSV, LIBSVM and tile stores.
- ``functions``: column expressions used inside operators (tokenising, cosine, map projections,
  point-in-polygon).
- ``operators``: the relational building blocks (similarity, profiling, features, models,
  evaluation, raster).
- ``plans``: end-to-end jobs and the named queries, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and similarity jobs.
"""

__version__ = "0.1.0"
