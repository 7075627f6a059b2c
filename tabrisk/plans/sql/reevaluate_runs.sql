-- AUC of each run with the labels logged at scoring time and with the current ones, by comparing all pairs.
WITH cur AS (SELECT record_id, cardio::DOUBLE AS now FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
s AS (SELECT l.run_id, l.record_id, l.label AS logged, l.probability[2] AS score, c.now
  FROM (SELECT DISTINCT * FROM score_log WHERE probability IS NOT NULL) l LEFT JOIN cur c USING (record_id)),
counts AS (SELECT run_id, count(logged) AS logged_rows, count(now) AS current_rows, count_if(now IS NOT NULL AND logged IS NULL)::BIGINT AS gained,
  count_if(logged IS NOT NULL AND now IS NULL)::BIGINT AS lost, count_if(logged <> now)::BIGINT AS changed FROM s GROUP BY run_id),
logged AS (SELECT p.run_id, avg(CASE WHEN p.score > n.score THEN 1e0 WHEN p.score = n.score THEN 0.5e0 ELSE 0e0 END) AS auc_logged
  FROM s p JOIN s n ON p.run_id = n.run_id AND p.logged = 1 AND n.logged = 0 GROUP BY ALL),
today AS (SELECT p.run_id, avg(CASE WHEN p.score > n.score THEN 1e0 WHEN p.score = n.score THEN 0.5e0 ELSE 0e0 END) AS auc_current
  FROM s p JOIN s n ON p.run_id = n.run_id AND p.now = 1 AND n.now = 0 GROUP BY ALL)
SELECT * FROM counts LEFT JOIN logged USING (run_id) LEFT JOIN today USING (run_id)
