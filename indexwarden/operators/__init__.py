"""Reusable DataFrame operators for building checks.

Each operator assumes that keys may be heavily skewed and documents how it handles the skew.
"""
