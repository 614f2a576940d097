"""Runnable reports: each job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per input, named
``<table>.parquet``.  Jobs read what they need with declared schemas and
hand the DataFrames to the study plans.
"""
