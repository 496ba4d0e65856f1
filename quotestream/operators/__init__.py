"""DataFrame-to-DataFrame operators; each takes and returns DataFrames only."""
