"""Flatten nested weather documents into time series for joins and aggregation."""
