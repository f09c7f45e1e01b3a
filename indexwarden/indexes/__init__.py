"""Index snapshots (timespans) and their members."""
