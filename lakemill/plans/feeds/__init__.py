"""CSV and JSON feed ingestion: typed loads, quarantine, a control table, and downstream jobs."""
