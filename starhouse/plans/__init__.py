"""The retail chain's jobs: each takes (spark, location) and returns a DataFrame."""
