"""Scalar expressions composed entirely of Spark's built-in functions.

The CSV, number, date and JSON parsers take and return SQL expression strings. A persisted view
can only store SQL text, so this lets jobs and views share one definition of every conversion.
"""
