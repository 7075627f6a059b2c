-- Accepted profiles crossed with the age_40_65 sweep, derived measures recomputed.
WITH pp AS (SELECT profile_id, round(age / 365.25e0) AS age, gender, cholesterol, gluc, smoke, alco, active, weight, round(height / 100e0, 2) AS height_m, ap_hi, ap_lo FROM profiles WHERE CASE WHEN age IS NULL THEN 'age' WHEN gender IS NULL THEN 'gender' WHEN height IS NULL OR height = 0 THEN 'height' WHEN weight IS NULL OR isnan(weight) THEN 'weight' WHEN ap_hi IS NULL THEN 'ap_hi' WHEN ap_lo IS NULL THEN 'ap_lo' WHEN cholesterol IS NULL THEN 'cholesterol' WHEN gluc IS NULL THEN 'gluc' WHEN smoke IS NULL THEN 'smoke' WHEN alco IS NULL THEN 'alco' WHEN active IS NULL THEN 'active' END IS NULL),
g AS (SELECT DISTINCT lower(trim(column_name)) AS column_name, mode, value FROM scenario_grid WHERE value IS NOT NULL AND grid_name = 'age_40_65'),
x AS (SELECT profile_id, g.value, gender, height_m, CASE WHEN g.column_name = 'age' THEN CAST(CASE WHEN g.mode = 'offset' THEN age + g.value ELSE g.value END AS DOUBLE) ELSE age END AS age, CASE WHEN g.column_name = 'weight' THEN CAST(CASE WHEN g.mode = 'offset' THEN weight + g.value ELSE g.value END AS DOUBLE) ELSE weight END AS weight, CASE WHEN g.column_name = 'ap_hi' THEN CAST(CASE WHEN g.mode = 'offset' THEN ap_hi + g.value ELSE g.value END AS INTEGER) ELSE ap_hi END AS ap_hi, CASE WHEN g.column_name = 'ap_lo' THEN CAST(CASE WHEN g.mode = 'offset' THEN ap_lo + g.value ELSE g.value END AS INTEGER) ELSE ap_lo END AS ap_lo, CASE WHEN g.column_name = 'cholesterol' THEN CAST(CASE WHEN g.mode = 'offset' THEN cholesterol + g.value ELSE g.value END AS INTEGER) ELSE cholesterol END AS cholesterol, CASE WHEN g.column_name = 'gluc' THEN CAST(CASE WHEN g.mode = 'offset' THEN gluc + g.value ELSE g.value END AS INTEGER) ELSE gluc END AS gluc, CASE WHEN g.column_name = 'smoke' THEN CAST(CASE WHEN g.mode = 'offset' THEN smoke + g.value ELSE g.value END AS INTEGER) ELSE smoke END AS smoke, CASE WHEN g.column_name = 'alco' THEN CAST(CASE WHEN g.mode = 'offset' THEN alco + g.value ELSE g.value END AS INTEGER) ELSE alco END AS alco, CASE WHEN g.column_name = 'active' THEN CAST(CASE WHEN g.mode = 'offset' THEN active + g.value ELSE g.value END AS INTEGER) ELSE active END AS active FROM pp, g)
SELECT profile_id, value, age, gender, cholesterol, gluc, smoke, alco, active, CASE WHEN height_m = 0 THEN NULL ELSE weight / (height_m * height_m) END AS bmi, (2e0 * ap_lo + ap_hi) / 3e0 AS mean_ap FROM x
