"""Sources and sinks: landed data, the warehouse's Parquet tables, and text exports."""
