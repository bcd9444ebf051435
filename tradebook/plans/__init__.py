"""Predefined jobs, grouped by domain. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist output write it under ``out``, or to a new folder under
``spark.checkpoint.dir`` if ``out`` is not set. Equivalent SQL definitions are kept alongside the jobs.
"""
