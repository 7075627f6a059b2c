-- Distinct check-up rows.
SELECT DISTINCT * FROM checkups
