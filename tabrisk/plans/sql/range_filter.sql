-- Current records with ap_hi in [90, 180] and ap_lo in [60, 120].
SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1) WHERE ap_hi BETWEEN 90 AND 180 AND ap_lo BETWEEN 60 AND 120
