"""Runnable jobs: read the tables, apply operators, return or write results.

Every job takes a Spark session and the folder holding the tables
(``isd_hourly``, ``isd_raw_lines``, ``score_lines``, ``report_lines`` as
Parquet); report jobs also take an output folder.
"""
