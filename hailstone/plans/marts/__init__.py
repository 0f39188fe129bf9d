"""Curated trips, and the marts and reports built on valid trips."""
