"""Load landed data into the raw tables, and audit and repair previously loaded data."""
