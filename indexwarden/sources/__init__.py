"""Input data sources: tables, the drop folder and live databases."""
