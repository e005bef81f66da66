"""DataFrame operators: interactions, aliases, lookups, sampling, scoring,
metrics, ranking and ALS training.  Each takes and returns DataFrames."""
