"""Batch operators. Most take and return DataFrames, so they compose with ``DataFrame.transform``."""
