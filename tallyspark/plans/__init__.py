"""Monitoring jobs.

Each job has a pure form over DataFrames (easy to test with hand-made rows)
and a runnable form ``job(spark, root)`` that reads the Parquet tables under
``root`` and returns the result DataFrame.
"""
