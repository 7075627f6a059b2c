-- Exact 2.5% and 97.5% lower quantiles of the 12 raw columns of the current records.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
qs_long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight, CAST(ap_hi AS DOUBLE) AS ap_hi, CAST(ap_lo AS DOUBLE) AS ap_lo, CAST(cholesterol AS DOUBLE) AS cholesterol, CAST(gluc AS DOUBLE) AS gluc, CAST(smoke AS DOUBLE) AS smoke, CAST(alco AS DOUBLE) AS alco, CAST(active AS DOUBLE) AS active, CAST(cardio AS DOUBLE) AS cardio FROM cur) ON age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio INTO NAME column_name VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
qs_cnt AS (SELECT column_name, value, count(*) AS c FROM qs_long GROUP BY ALL),
qs_cum AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value) AS cum, sum(c) OVER (PARTITION BY column_name) AS n FROM qs_cnt),
qs_q AS (SELECT column_name, min(value) FILTER (WHERE cum >= ceil(0.025 * n)) AS q_low, min(value) FILTER (WHERE cum >= ceil(0.975 * n)) AS q_high FROM qs_cum GROUP BY column_name),
qs AS (SELECT cols.column_name, q.q_low, q.q_high FROM (VALUES ('age'), ('gender'), ('height'), ('weight'), ('ap_hi'), ('ap_lo'), ('cholesterol'), ('gluc'), ('smoke'), ('alco'), ('active'), ('cardio')) AS cols(column_name) LEFT JOIN qs_q AS q USING (column_name))
SELECT * FROM qs
