"""Exploratory data analysis: profiling, fare anomalies, and approximate statistics for tables too large to sort."""
