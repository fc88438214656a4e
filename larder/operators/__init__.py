"""Table builders, reports and audits: each a function from DataFrames to a DataFrame."""
