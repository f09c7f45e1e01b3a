"""Numbered day-shift checks and repairs for price configuration and identifiers.

Every check takes `(tables, as_of, settings)` and returns its findings.
"""
