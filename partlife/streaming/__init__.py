"""Structured Streaming jobs that incrementally update tables as log files and backups arrive.

Each job takes `(spark, data_dir, output)`, processes any new files, and returns its table. Call it
again with the same `output` to resume, whether the previous run succeeded or failed.
Results do not depend on arrival order, batch boundaries or duplicate deliveries, and late data is
never dropped.
"""
