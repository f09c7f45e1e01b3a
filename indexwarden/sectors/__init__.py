"""Sector reconciliation between the security master and an external provider."""
