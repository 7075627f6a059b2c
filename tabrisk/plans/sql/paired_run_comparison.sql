-- AUC of every two runs over the records both scored, and the standard error of the difference.
WITH scored AS (SELECT run_id, record_id, label, probability[2] AS score FROM (SELECT DISTINCT * FROM score_log) WHERE label IS NOT NULL AND probability IS NOT NULL),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.record_id, a.label, a.score AS a, b.score AS b
  FROM scored a JOIN scored b ON a.record_id = b.record_id AND a.label = b.label AND a.run_id < b.run_id),
placed AS (
  SELECT x.run_a, x.run_b, x.record_id, x.label,
    avg(CASE WHEN (y.a < x.a) = (x.label = 1) AND y.a <> x.a THEN 1e0 WHEN y.a = x.a THEN 0.5e0 ELSE 0e0 END) AS place_a,
    avg(CASE WHEN (y.b < x.b) = (x.label = 1) AND y.b <> x.b THEN 1e0 WHEN y.b = x.b THEN 0.5e0 ELSE 0e0 END) AS place_b
  FROM pairs x JOIN pairs y ON x.run_a = y.run_a AND x.run_b = y.run_b AND x.label <> y.label GROUP BY ALL),
sizes AS (SELECT run_a, run_b, count(*)::BIGINT AS records FROM pairs GROUP BY ALL),
summed AS (SELECT run_a, run_b, count_if(label = 1) AS p, count_if(label = 0) AS n,
    avg(place_a) FILTER (label = 1) AS auc_a, avg(place_b) FILTER (label = 1) AS auc_b,
    var_samp(place_a - place_b) FILTER (label = 1) AS v1, var_samp(place_a - place_b) FILTER (label = 0) AS v0
  FROM placed GROUP BY ALL)
SELECT s.run_a, s.run_b, s.records, auc_a, auc_b, CASE WHEN p > 1 AND n > 1 THEN sqrt(v1 / p + v0 / n) END AS std_error
FROM sizes s LEFT JOIN summed USING (run_a, run_b)
