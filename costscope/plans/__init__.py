"""Jobs that write tables: reports, ingestion and merges into persistent state."""
