-- The master rows valid on the day under check.
SELECT * FROM master_attributes WHERE DATE '2026-09-16' BETWEEN valid_from AND valid_to
