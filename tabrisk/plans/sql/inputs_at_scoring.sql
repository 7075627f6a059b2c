-- Per logged score: the record's version known when it was made, and the fields corrected since.
WITH log AS (SELECT DISTINCT run_id, record_id, scored_at FROM score_log),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
known AS (SELECT * EXCLUDE (rn) FROM (
  SELECT l.run_id, l.scored_at, c.*, row_number() OVER (PARTITION BY l.run_id, l.record_id ORDER BY c.received_at DESC, c.source_file DESC, c.line_no DESC) AS rn
  FROM log l JOIN checkups c ON c.record_id = l.record_id AND c.received_at <= l.scored_at) WHERE rn = 1)
SELECT l.run_id, l.record_id, l.scored_at, k.age, k.gender, k.height, k.weight, k.ap_hi, k.ap_lo, k.cholesterol, k.gluc, k.smoke, k.alco, k.active,
  k.received_at, k.source_file, k.line_no,
  CASE WHEN k.line_no IS NOT NULL THEN list_filter([
    CASE WHEN k.age IS DISTINCT FROM c.age THEN 'age' END,
    CASE WHEN k.gender IS DISTINCT FROM c.gender THEN 'gender' END,
    CASE WHEN k.height IS DISTINCT FROM c.height THEN 'height' END,
    CASE WHEN k.weight IS DISTINCT FROM c.weight THEN 'weight' END,
    CASE WHEN k.ap_hi IS DISTINCT FROM c.ap_hi THEN 'ap_hi' END,
    CASE WHEN k.ap_lo IS DISTINCT FROM c.ap_lo THEN 'ap_lo' END,
    CASE WHEN k.cholesterol IS DISTINCT FROM c.cholesterol THEN 'cholesterol' END,
    CASE WHEN k.gluc IS DISTINCT FROM c.gluc THEN 'gluc' END,
    CASE WHEN k.smoke IS DISTINCT FROM c.smoke THEN 'smoke' END,
    CASE WHEN k.alco IS DISTINCT FROM c.alco THEN 'alco' END,
    CASE WHEN k.active IS DISTINCT FROM c.active THEN 'active' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM log l LEFT JOIN known k ON k.run_id = l.run_id AND k.record_id = l.record_id LEFT JOIN cur c ON c.record_id = l.record_id
