-- Current records with the 11 feature fields filled by exact lower medians.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
med_long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight, CAST(ap_hi AS DOUBLE) AS ap_hi, CAST(ap_lo AS DOUBLE) AS ap_lo, CAST(cholesterol AS DOUBLE) AS cholesterol, CAST(gluc AS DOUBLE) AS gluc, CAST(smoke AS DOUBLE) AS smoke, CAST(alco AS DOUBLE) AS alco, CAST(active AS DOUBLE) AS active FROM cur) ON age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active INTO NAME column_name VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
med_cnt AS (SELECT column_name, value, count(*) AS c FROM med_long GROUP BY ALL),
med_cum AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value) AS cum, sum(c) OVER (PARTITION BY column_name) AS n FROM med_cnt),
med_q AS (SELECT column_name, min(value) FILTER (WHERE cum >= ceil(0.5 * n)) AS fill FROM med_cum GROUP BY column_name),
med AS (SELECT cols.column_name, q.fill FROM (VALUES ('age'), ('gender'), ('height'), ('weight'), ('ap_hi'), ('ap_lo'), ('cholesterol'), ('gluc'), ('smoke'), ('alco'), ('active')) AS cols(column_name) LEFT JOIN med_q AS q USING (column_name))
SELECT record_id, coalesce(age, CAST((SELECT fill FROM med WHERE column_name = 'age') AS INTEGER)) AS age, coalesce(gender, CAST((SELECT fill FROM med WHERE column_name = 'gender') AS INTEGER)) AS gender, coalesce(height, CAST((SELECT fill FROM med WHERE column_name = 'height') AS INTEGER)) AS height, CASE WHEN weight IS NULL OR isnan(weight) THEN (SELECT fill FROM med WHERE column_name = 'weight') ELSE weight END AS weight, coalesce(ap_hi, CAST((SELECT fill FROM med WHERE column_name = 'ap_hi') AS INTEGER)) AS ap_hi, coalesce(ap_lo, CAST((SELECT fill FROM med WHERE column_name = 'ap_lo') AS INTEGER)) AS ap_lo, coalesce(cholesterol, CAST((SELECT fill FROM med WHERE column_name = 'cholesterol') AS INTEGER)) AS cholesterol, coalesce(gluc, CAST((SELECT fill FROM med WHERE column_name = 'gluc') AS INTEGER)) AS gluc, coalesce(smoke, CAST((SELECT fill FROM med WHERE column_name = 'smoke') AS INTEGER)) AS smoke, coalesce(alco, CAST((SELECT fill FROM med WHERE column_name = 'alco') AS INTEGER)) AS alco, coalesce(active, CAST((SELECT fill FROM med WHERE column_name = 'active') AS INTEGER)) AS active, cardio FROM cur
