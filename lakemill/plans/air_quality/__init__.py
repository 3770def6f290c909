"""Pipeline that loads air-quality snapshots from staged JSON files into raw, clean and wide tables."""
