"""Jobs that ingest raw files and incrementally update stored tables."""
