"""Ingest, clean, model and analyse road-crash reports with PySpark.

``functions`` and ``operators`` work on any table, ``sources`` handles storage I/O, and ``plans``,
``streaming`` and ``models`` contain the jobs specific to crash reports.
"""

__version__ = "0.1.0"
