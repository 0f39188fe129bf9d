"""DuckDB reference queries for the permit jobs."""

LATEST_PERMITS = """
SELECT row_number() OVER (ORDER BY start_date DESC, event_id NULLS LAST, event_name NULLS LAST,
    event_type NULLS LAST, end_date NULLS LAST, event_borough NULLS LAST, event_location NULLS LAST,
    fetched_at) AS row_no, *
FROM permits WHERE start_date BETWEEN '2024-01-01 00:00:00' AND '2024-01-31 23:59:59.999'
QUALIFY row_no <= 50000"""

UPSERT_PERMITS = """
SELECT * FROM permits WHERE event_id IS NOT NULL AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, start_date ORDER BY fetched_at DESC,
    end_date DESC NULLS LAST, event_name DESC NULLS LAST, event_type DESC NULLS LAST,
    event_borough DESC NULLS LAST, event_location DESC NULLS LAST) = 1"""
