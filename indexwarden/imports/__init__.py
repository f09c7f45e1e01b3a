"""Health checks for the corporate-action importer, based on its run log."""
