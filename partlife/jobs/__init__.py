"""Batch jobs that write their results to storage.

The entry points are functions that take `(spark, data_dir, output)`. If `output` is omitted, they
write to a new folder under the checkpoint directory, which is useful for trial runs.
"""
