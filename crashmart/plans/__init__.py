"""Batch jobs and reports on crash data.

Functions that take ``(spark, data_dir)`` read their inputs from a directory of ``<table>.parquet`` tables. Those
that write results also take an ``output`` directory, which defaults to a new one in the cluster's shared directory.
"""
