-- kg / m^2; NULL for NULL inputs, NaN weight or zero height.
SELECT record_id,
  CASE WHEN weight IS NULL OR isnan(weight) OR height IS NULL OR round(height / 100e0, 2) = 0 THEN NULL
       ELSE weight / (round(height / 100e0, 2) * round(height / 100e0, 2)) END AS bmi
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1)
