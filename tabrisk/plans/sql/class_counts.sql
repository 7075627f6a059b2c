-- Current records per whole-year age and label, before cleaning.
SELECT round(age / 365.25e0) AS age_years, cardio, count(*)::BIGINT AS n FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1) GROUP BY ALL
