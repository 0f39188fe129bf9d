"""Write source data to the raw folder and export tables for downstream consumers."""
