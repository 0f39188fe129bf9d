"""Validate the raw tables, process quarantined rows, and compute data quality metrics."""
