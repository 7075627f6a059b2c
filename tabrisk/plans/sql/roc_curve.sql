-- ROC points per run: a start row, then one per distinct score.
WITH scored AS (SELECT run_id, record_id, label, probability[2] AS score, prediction FROM (SELECT DISTINCT * FROM score_log) WHERE label IS NOT NULL AND probability IS NOT NULL),
groups AS (SELECT run_id, score, count_if(label = 1)::BIGINT AS pos, count_if(label = 0)::BIGINT AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, lead(pos) OVER w2 AS next_pos, lead(neg) OVER w2 AS next_neg,
  sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N FROM groups
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY run_id ORDER BY score DESC)),
pts AS (SELECT run_id, score AS threshold, cum_neg AS fp, cum_pos AS tp, P, N FROM cum
  UNION ALL SELECT DISTINCT run_id, 'inf'::DOUBLE, 0, 0, P, N FROM cum)
SELECT run_id, threshold, fp::BIGINT AS fp, tp::BIGINT AS tp, CASE WHEN N > 0 THEN fp / N::DOUBLE END AS fpr, CASE WHEN P > 0 THEN tp / P::DOUBLE END AS tpr FROM pts
