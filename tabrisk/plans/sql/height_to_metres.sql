-- Height in metres, two decimals.
SELECT record_id, round(height / 100e0, 2) AS height_m FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1)
