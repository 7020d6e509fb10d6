"""End-to-end jobs over a folder of input tables.

Every job here is a function ``(spark, data_dir, **params) -> DataFrame``. It reads the raw
tables ``<data_dir>/<table>.parquet``, runs the operators, writes its output under the
session's shared folder (see :func:`followcast.sources.sinks.warehouse`) as a production run
would, and returns the written rows. Parameters default to the workload's standard days.
"""
