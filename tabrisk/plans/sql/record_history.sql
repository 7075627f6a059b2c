-- Each record's distinct rows, numbered in the order of receipt, with the fields changed since the one before.
WITH versions AS (
  SELECT *, row_number() OVER w AS version, lag({age: age, gender: gender, height: height, weight: weight, ap_hi: ap_hi, ap_lo: ap_lo, cholesterol: cholesterol, gluc: gluc, smoke: smoke, alco: alco, active: active, cardio: cardio}) OVER w AS p
  FROM (SELECT DISTINCT * FROM checkups)
  WINDOW w AS (PARTITION BY record_id ORDER BY received_at NULLS FIRST, source_file NULLS FIRST, line_no NULLS FIRST))
SELECT record_id, version, CASE WHEN version > 1 THEN list_filter([
    CASE WHEN age IS DISTINCT FROM p.age THEN 'age' END,
    CASE WHEN gender IS DISTINCT FROM p.gender THEN 'gender' END,
    CASE WHEN height IS DISTINCT FROM p.height THEN 'height' END,
    CASE WHEN weight IS DISTINCT FROM p.weight THEN 'weight' END,
    CASE WHEN ap_hi IS DISTINCT FROM p.ap_hi THEN 'ap_hi' END,
    CASE WHEN ap_lo IS DISTINCT FROM p.ap_lo THEN 'ap_lo' END,
    CASE WHEN cholesterol IS DISTINCT FROM p.cholesterol THEN 'cholesterol' END,
    CASE WHEN gluc IS DISTINCT FROM p.gluc THEN 'gluc' END,
    CASE WHEN smoke IS DISTINCT FROM p.smoke THEN 'smoke' END,
    CASE WHEN alco IS DISTINCT FROM p.alco THEN 'alco' END,
    CASE WHEN active IS DISTINCT FROM p.active THEN 'active' END,
    CASE WHEN cardio IS DISTINCT FROM p.cardio THEN 'cardio' END], lambda x: x IS NOT NULL) END AS changed,
  age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio, site_code, examined_at, received_at, source_file, line_no
FROM versions
