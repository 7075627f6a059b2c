-- (2 x diastolic + systolic) / 3.
SELECT record_id, (2e0 * ap_lo + ap_hi) / 3e0 AS mean_ap FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1)
