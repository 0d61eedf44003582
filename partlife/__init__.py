"""Lifecycle analytics for bikes and their components, built on PySpark."""
