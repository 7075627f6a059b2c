-- Area under the ROC curve per run, ties counting half.
WITH scored AS (SELECT run_id, record_id, label, probability[2] AS score, prediction FROM (SELECT DISTINCT * FROM score_log) WHERE label IS NOT NULL AND probability IS NOT NULL),
groups AS (SELECT run_id, score, count_if(label = 1)::BIGINT AS pos, count_if(label = 0)::BIGINT AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, lead(pos) OVER w2 AS next_pos, lead(neg) OVER w2 AS next_neg,
  sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N FROM groups
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY run_id ORDER BY score DESC)),
auc AS (SELECT run_id, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (cum_pos - pos + pos / 2e0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc FROM cum GROUP BY run_id)
SELECT * FROM auc
