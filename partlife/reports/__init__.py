"""Reports. Each module defines source-independent DataFrame transformations, followed by
`(spark, data_dir)` entry points that apply them to the raw tables.
"""
