"""Cricket match pipeline, from staged JSON files to clean tables and a star schema."""
