"""Streaming jobs that update tables incrementally as files arrive.

Each job takes a stream, a table and a checkpoint directory, processes all new data and returns.
Results are independent of arrival order, micro-batch boundaries and restarts.

No job uses a watermark. Trips arrive months late and some timestamps are years in the future, so
any watermark would drop valid rows.
"""
