"""Batch jobs.

Each job is a function that takes a SparkSession and the input table directory, and returns a DataFrame.
Jobs that also write exports, models or a report take an ``output_dir``. Strings are always compared exactly and
sorted by code point. A *content duplicate* is a row that matches another on every non-key column.
"""
