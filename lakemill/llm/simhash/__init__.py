"""Document similarity search and near-duplicate removal using 64-bit SimHash fingerprints."""
