"""Queries over a stored snapshot: each takes (spark, snapshot folder) and returns a DataFrame."""
