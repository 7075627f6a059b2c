-- Accepted profiles in prepared units.
WITH pp AS (SELECT profile_id, round(age / 365.25e0) AS age, gender, cholesterol, gluc, smoke, alco, active, weight, round(height / 100e0, 2) AS height_m, ap_hi, ap_lo FROM profiles WHERE CASE WHEN age IS NULL THEN 'age' WHEN gender IS NULL THEN 'gender' WHEN height IS NULL OR height = 0 THEN 'height' WHEN weight IS NULL OR isnan(weight) THEN 'weight' WHEN ap_hi IS NULL THEN 'ap_hi' WHEN ap_lo IS NULL THEN 'ap_lo' WHEN cholesterol IS NULL THEN 'cholesterol' WHEN gluc IS NULL THEN 'gluc' WHEN smoke IS NULL THEN 'smoke' WHEN alco IS NULL THEN 'alco' WHEN active IS NULL THEN 'active' END IS NULL)
SELECT profile_id, age, gender, cholesterol, gluc, smoke, alco, active, CASE WHEN height_m = 0 THEN NULL ELSE weight / (height_m * height_m) END AS bmi, (2e0 * ap_lo + ap_hi) / 3e0 AS mean_ap FROM pp
