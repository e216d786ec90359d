"""Whole jobs over the input tables; each takes (spark, folder) and returns a DataFrame."""
