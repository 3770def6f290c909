"""Search and statistics for query history and load history."""
