-- Per run and tenth of the probability range: rows, mean predicted probability, observed positive rate.
WITH scored AS (SELECT run_id, record_id, label, probability[2] AS score FROM (SELECT DISTINCT * FROM score_log)
  WHERE label IS NOT NULL AND probability IS NOT NULL)
SELECT run_id, least(CAST(floor(score * 10) AS INTEGER), 9) AS bin, count(*)::BIGINT AS rows,
  avg(score) AS mean_score, avg(label) AS observed_rate
FROM scored GROUP BY ALL
