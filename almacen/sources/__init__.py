"""Sources and sinks: landed tables, file ingestion and published tables."""
