"""Operators that transform DataFrames or fit statistics on them, taking column names as arguments."""
