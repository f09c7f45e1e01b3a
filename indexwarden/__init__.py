"""Data-quality checks, reconciliations and repairs for an index calculator, on Apache Spark."""

from indexwarden.session import build_session
from indexwarden.settings import Settings
from indexwarden.sources.tables import Tables

__all__ = ["Settings", "Tables", "build_session"]
