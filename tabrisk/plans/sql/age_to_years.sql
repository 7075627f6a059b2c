-- Age in whole years, halves away from zero.
SELECT record_id, round(age / 365.25e0) AS age_years FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1)
