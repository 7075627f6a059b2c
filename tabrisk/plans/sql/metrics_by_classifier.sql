-- Runs, mean AUC and best run per classifier kind.
WITH scored AS (SELECT run_id, record_id, label, probability[2] AS score, prediction FROM (SELECT DISTINCT * FROM score_log) WHERE label IS NOT NULL AND probability IS NOT NULL),
counts AS (SELECT run_id, count(*)::BIGINT AS n, count_if(label = 1 AND prediction = 1)::BIGINT AS tp, count_if(label = 0 AND prediction = 1)::BIGINT AS fp, count_if(label = 0 AND prediction = 0)::BIGINT AS tn, count_if(label = 1 AND prediction = 0)::BIGINT AS fn FROM scored GROUP BY run_id),
rates AS (SELECT *, (tp + tn)::DOUBLE / n AS accuracy,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2e0 * tp / (2 * tp + fp + fn) ELSE 0e0 END AS f1_pos,
  CASE WHEN 2 * tn + fn + fp > 0 THEN 2e0 * tn / (2 * tn + fn + fp) ELSE 0e0 END AS f1_neg,
  (tp + fn)::DOUBLE AS pp, (tn + fp)::DOUBLE AS nn FROM counts),
groups AS (SELECT run_id, score, count_if(label = 1)::BIGINT AS pos, count_if(label = 0)::BIGINT AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM groups),
auc AS (SELECT run_id, CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (cum_pos - pos + pos / 2e0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc FROM cum GROUP BY run_id),
mbr AS (SELECT r.run_id, n, tp, fp, tn, fn, accuracy, f1_pos AS f1_binary, (pp * f1_pos + nn * f1_neg) / n AS f1_weighted, accuracy AS weighted_tpr,
  CASE WHEN pp > 0 AND nn > 0 THEN (pp * fp / nn + nn * fn / pp) / n END AS weighted_fpr, auc FROM rates r JOIN auc USING (run_id)),
j AS (SELECT m.run_id, m.auc, CASE lower(trim(s.classifier)) WHEN 'decision tree' THEN 'decision_tree' WHEN 'random forest' THEN 'random_forest' WHEN 'gradient boosting' THEN 'gradient_boosting' WHEN 'svm' THEN 'svm' ELSE 'other' END AS kind
  FROM mbr m JOIN model_runs r USING (run_id) JOIN model_settings s USING (setting_id))
SELECT kind, count(*)::BIGINT AS runs, avg(auc) AS mean_auc, arg_max(run_id, (auc, -run_id)) FILTER (WHERE auc IS NOT NULL) AS best_run_id FROM j GROUP BY kind
