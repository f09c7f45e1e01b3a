"""The security master: snapshots, history checks, identifiers and names."""
