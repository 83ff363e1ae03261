"""The data jobs, each a function from DataFrames to DataFrames, plus the
writes that store their results."""
