"""Analysis operators: each takes a Marketplace (or DataFrames) and returns a DataFrame."""
