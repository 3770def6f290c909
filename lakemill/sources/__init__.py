"""Data sources and sinks: stages, file formats, scratch storage and the warehouse."""
