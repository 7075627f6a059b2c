-- Records with two or more distinct rows that differ in the 12 measurement and label fields.
WITH d AS (SELECT DISTINCT * FROM checkups),
g AS (
  SELECT record_id, count(*) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) > 1 AS d_age,
    count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1 AS d_gender,
    count(DISTINCT height) + max(CASE WHEN height IS NULL THEN 1 ELSE 0 END) > 1 AS d_height,
    count(DISTINCT weight) + max(CASE WHEN weight IS NULL THEN 1 ELSE 0 END) > 1 AS d_weight,
    count(DISTINCT ap_hi) + max(CASE WHEN ap_hi IS NULL THEN 1 ELSE 0 END) > 1 AS d_ap_hi,
    count(DISTINCT ap_lo) + max(CASE WHEN ap_lo IS NULL THEN 1 ELSE 0 END) > 1 AS d_ap_lo,
    count(DISTINCT cholesterol) + max(CASE WHEN cholesterol IS NULL THEN 1 ELSE 0 END) > 1 AS d_cholesterol,
    count(DISTINCT gluc) + max(CASE WHEN gluc IS NULL THEN 1 ELSE 0 END) > 1 AS d_gluc,
    count(DISTINCT smoke) + max(CASE WHEN smoke IS NULL THEN 1 ELSE 0 END) > 1 AS d_smoke,
    count(DISTINCT alco) + max(CASE WHEN alco IS NULL THEN 1 ELSE 0 END) > 1 AS d_alco,
    count(DISTINCT active) + max(CASE WHEN active IS NULL THEN 1 ELSE 0 END) > 1 AS d_active,
    count(DISTINCT cardio) + max(CASE WHEN cardio IS NULL THEN 1 ELSE 0 END) > 1 AS d_cardio
  FROM d GROUP BY record_id)
SELECT record_id, versions, first_received, last_received,
  list_filter([CASE WHEN d_age THEN 'age' END, CASE WHEN d_gender THEN 'gender' END,
    CASE WHEN d_height THEN 'height' END, CASE WHEN d_weight THEN 'weight' END,
    CASE WHEN d_ap_hi THEN 'ap_hi' END, CASE WHEN d_ap_lo THEN 'ap_lo' END,
    CASE WHEN d_cholesterol THEN 'cholesterol' END, CASE WHEN d_gluc THEN 'gluc' END,
    CASE WHEN d_smoke THEN 'smoke' END, CASE WHEN d_alco THEN 'alco' END,
    CASE WHEN d_active THEN 'active' END, CASE WHEN d_cardio THEN 'cardio' END], lambda x: x IS NOT NULL) AS changed
FROM g
WHERE d_age OR d_gender OR d_height OR d_weight OR d_ap_hi OR d_ap_lo OR d_cholesterol OR d_gluc
   OR d_smoke OR d_alco OR d_active OR d_cardio
