-- Rows appended by loading every delivered file not yet in the check-ups.
WITH h AS (SELECT source_file, list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ';'), lambda x: lower(trim(x, ' '))) AS names FROM intake_lines WHERE line_no = 1),
hh AS (SELECT source_file, names, len(names) = 13 AND len(list_distinct(names)) = 13 AND list_has_all(['id', 'age', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo', 'cholesterol', 'gluc', 'smoke', 'alco', 'active', 'cardio'], names) AS header_ok FROM h),
l AS (SELECT i.*, hh.names, hh.header_ok, regexp_replace(i.line, '\r$', '') AS stripped,
  list_transform(string_split(regexp_replace(i.line, '\r$', ''), ';'), lambda x: trim(x, ' ')) AS fields,
  list_transform(string_split(regexp_replace(regexp_replace(i.line, '\r$', ''), '^' || chr(65279), ''), ';'), lambda x: lower(trim(x, ' '))) AS lnames FROM intake_lines i LEFT JOIN hh USING (source_file)),
c AS (SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN names IS NULL OR NOT header_ok THEN 'invalid'
  WHEN regexp_full_match(stripped, '\s*') OR lnames = names THEN 'skipped'
  WHEN len(fields) = 13 AND (regexp_full_match(coalesce(fields[list_position(names, 'id')], 'x'), '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'id')] AS BIGINT) IS NOT NULL) AND (fields[list_position(names, 'age')] = '' OR (regexp_full_match(fields[list_position(names, 'age')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'age')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'gender')] = '' OR (regexp_full_match(fields[list_position(names, 'gender')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'gender')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'height')] = '' OR (regexp_full_match(fields[list_position(names, 'height')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'height')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'weight')] = '' OR regexp_full_match(fields[list_position(names, 'weight')], '-?[0-9]+(\.[0-9]+)?') OR lower(fields[list_position(names, 'weight')]) = 'nan') AND (fields[list_position(names, 'ap_hi')] = '' OR (regexp_full_match(fields[list_position(names, 'ap_hi')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'ap_hi')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'ap_lo')] = '' OR (regexp_full_match(fields[list_position(names, 'ap_lo')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'ap_lo')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'cholesterol')] = '' OR (regexp_full_match(fields[list_position(names, 'cholesterol')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'cholesterol')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'gluc')] = '' OR (regexp_full_match(fields[list_position(names, 'gluc')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'gluc')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'smoke')] = '' OR (regexp_full_match(fields[list_position(names, 'smoke')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'smoke')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'alco')] = '' OR (regexp_full_match(fields[list_position(names, 'alco')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'alco')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'active')] = '' OR (regexp_full_match(fields[list_position(names, 'active')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'active')] AS INTEGER) IS NOT NULL)) AND (fields[list_position(names, 'cardio')] = '' OR (regexp_full_match(fields[list_position(names, 'cardio')], '-?[0-9]+') AND TRY_CAST(fields[list_position(names, 'cardio')] AS INTEGER) IS NOT NULL)) THEN 'valid' ELSE 'invalid' END AS status FROM l),
p AS (SELECT CAST(fields[list_position(names, 'id')] AS BIGINT) AS record_id, CASE WHEN fields[list_position(names, 'age')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'age')] AS INTEGER) END AS age, CASE WHEN fields[list_position(names, 'gender')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'gender')] AS INTEGER) END AS gender, CASE WHEN fields[list_position(names, 'height')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'height')] AS INTEGER) END AS height, CASE WHEN fields[list_position(names, 'weight')] = '' THEN NULL WHEN lower(fields[list_position(names, 'weight')]) = 'nan' THEN 'NaN'::DOUBLE ELSE CAST(fields[list_position(names, 'weight')] AS DOUBLE) END AS weight, CASE WHEN fields[list_position(names, 'ap_hi')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'ap_hi')] AS INTEGER) END AS ap_hi, CASE WHEN fields[list_position(names, 'ap_lo')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'ap_lo')] AS INTEGER) END AS ap_lo, CASE WHEN fields[list_position(names, 'cholesterol')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'cholesterol')] AS INTEGER) END AS cholesterol, CASE WHEN fields[list_position(names, 'gluc')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'gluc')] AS INTEGER) END AS gluc, CASE WHEN fields[list_position(names, 'smoke')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'smoke')] AS INTEGER) END AS smoke, CASE WHEN fields[list_position(names, 'alco')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'alco')] AS INTEGER) END AS alco, CASE WHEN fields[list_position(names, 'active')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'active')] AS INTEGER) END AS active, CASE WHEN fields[list_position(names, 'cardio')] = '' THEN NULL ELSE CAST(fields[list_position(names, 'cardio')] AS INTEGER) END AS cardio, source_file, line_no, received_at FROM c WHERE status = 'valid' AND source_file NOT IN (SELECT source_file FROM checkups))
SELECT record_id, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio, split_part(source_file, '/', 2) AS site_code,
  NULL::TIMESTAMPTZ AS examined_at, received_at, source_file, line_no FROM p
