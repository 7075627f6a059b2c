-- Accepted flag and first failing field per profile.
SELECT profile_id, CASE WHEN age IS NULL THEN 'age' WHEN gender IS NULL THEN 'gender' WHEN height IS NULL OR height = 0 THEN 'height' WHEN weight IS NULL OR isnan(weight) THEN 'weight' WHEN ap_hi IS NULL THEN 'ap_hi' WHEN ap_lo IS NULL THEN 'ap_lo' WHEN cholesterol IS NULL THEN 'cholesterol' WHEN gluc IS NULL THEN 'gluc' WHEN smoke IS NULL THEN 'smoke' WHEN alco IS NULL THEN 'alco' WHEN active IS NULL THEN 'active' END IS NULL AS accepted, CASE WHEN age IS NULL THEN 'age' WHEN gender IS NULL THEN 'gender' WHEN height IS NULL OR height = 0 THEN 'height' WHEN weight IS NULL OR isnan(weight) THEN 'weight' WHEN ap_hi IS NULL THEN 'ap_hi' WHEN ap_lo IS NULL THEN 'ap_lo' WHEN cholesterol IS NULL THEN 'cholesterol' WHEN gluc IS NULL THEN 'gluc' WHEN smoke IS NULL THEN 'smoke' WHEN alco IS NULL THEN 'alco' WHEN active IS NULL THEN 'active' END AS reason FROM profiles
