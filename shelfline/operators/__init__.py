"""Business operators: each takes and returns DataFrames."""
