"""Named jobs: each takes (spark, raw table folder) and returns a DataFrame."""
