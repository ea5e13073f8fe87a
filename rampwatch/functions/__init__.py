"""Spark SQL expression builders.

These functions take and return Spark SQL expression strings. Spark parses a whole expression in one
call, whereas building it from ``Column`` objects costs several JVM calls per operator.
Across the feature table's hundred columns, that overhead adds seconds per job.
"""
