"""tallyframe: exam-score and weather-station analytics on Spark DataFrames.

Readers turn landed text lines into typed tables, operators are plain
``DataFrame -> DataFrame`` functions built from Spark's own expressions, and
jobs in :mod:`tallyframe.plans` wire readers, operators and the report writer
into runnable entry points.
"""

__version__ = "0.1.0"
