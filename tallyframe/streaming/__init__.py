"""Structured Streaming jobs over landed observations and weather lines.

Sources are file streams over a landing folder (new Parquet files are new
arrivals). Stateful aggregates keep their state in the query's checkpoint,
so a restarted query resumes without loss or double counting. Results are
written by ``foreachBatch`` into one partition per micro-batch id: a batch
replayed after a failure overwrites its own partition, so nothing is written
twice, and readers resolve the latest value per key.
"""
