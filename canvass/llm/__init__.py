"""Operators that prepare text for training language models: each takes and returns
DataFrames and leaves the distribution of the work to Spark."""
