"""Column expressions for names, comma-separated lists, numeric strings and fingerprints."""
