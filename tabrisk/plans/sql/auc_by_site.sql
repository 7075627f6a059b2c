-- Per run and clinic of the scored record's current version: rows, positive rate, AUC.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
scored AS (SELECT s.run_id, s.record_id, s.label, s.probability[2] AS score, c.site_code
  FROM (SELECT DISTINCT * FROM score_log) s JOIN cur c USING (record_id)
  WHERE s.label IS NOT NULL AND s.probability IS NOT NULL),
groups AS (SELECT run_id, site_code, score, count_if(label = 1)::BIGINT AS pos, count_if(label = 0)::BIGINT AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY run_id, site_code ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM groups),
auc AS (SELECT run_id, site_code, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (cum_pos - pos + pos / 2e0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc FROM cum GROUP BY ALL)
SELECT s.run_id, s.site_code, count(*)::BIGINT AS rows, avg(s.label) AS positive_rate, any_value(a.auc) AS auc
FROM scored s JOIN auc a USING (run_id, site_code) GROUP BY s.run_id, s.site_code
