-- Prepared rows per whole-year age and label.
WITH prepared AS (
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
base AS (SELECT record_id, round(age / 365.25e0) AS age, gender, round(height / 100e0, 2) AS height_m, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio AS cardio FROM cur WHERE cardio IS NOT NULL),
med_long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(height_m AS DOUBLE) AS height_m, CAST(weight AS DOUBLE) AS weight, CAST(ap_hi AS DOUBLE) AS ap_hi, CAST(ap_lo AS DOUBLE) AS ap_lo, CAST(cholesterol AS DOUBLE) AS cholesterol, CAST(gluc AS DOUBLE) AS gluc, CAST(smoke AS DOUBLE) AS smoke, CAST(alco AS DOUBLE) AS alco, CAST(active AS DOUBLE) AS active FROM base) ON age, gender, height_m, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active INTO NAME column_name VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
med_cnt AS (SELECT column_name, value, count(*) AS c FROM med_long GROUP BY ALL),
med_cum AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value) AS cum, sum(c) OVER (PARTITION BY column_name) AS n FROM med_cnt),
med_q AS (SELECT column_name, min(value) FILTER (WHERE cum >= ceil(0.5 * n)) AS fill FROM med_cum GROUP BY column_name),
med AS (SELECT cols.column_name, q.fill FROM (VALUES ('age'), ('gender'), ('height_m'), ('weight'), ('ap_hi'), ('ap_lo'), ('cholesterol'), ('gluc'), ('smoke'), ('alco'), ('active')) AS cols(column_name) LEFT JOIN med_q AS q USING (column_name)),
filled AS (SELECT record_id, coalesce(age, CAST((SELECT fill FROM med WHERE column_name = 'age') AS DOUBLE)) AS age, coalesce(gender, CAST((SELECT fill FROM med WHERE column_name = 'gender') AS INTEGER)) AS gender, coalesce(height_m, CAST((SELECT fill FROM med WHERE column_name = 'height_m') AS DOUBLE)) AS height_m, coalesce(weight, CAST((SELECT fill FROM med WHERE column_name = 'weight') AS DOUBLE)) AS weight, coalesce(ap_hi, CAST((SELECT fill FROM med WHERE column_name = 'ap_hi') AS INTEGER)) AS ap_hi, coalesce(ap_lo, CAST((SELECT fill FROM med WHERE column_name = 'ap_lo') AS INTEGER)) AS ap_lo, coalesce(cholesterol, CAST((SELECT fill FROM med WHERE column_name = 'cholesterol') AS INTEGER)) AS cholesterol, coalesce(gluc, CAST((SELECT fill FROM med WHERE column_name = 'gluc') AS INTEGER)) AS gluc, coalesce(smoke, CAST((SELECT fill FROM med WHERE column_name = 'smoke') AS INTEGER)) AS smoke, coalesce(alco, CAST((SELECT fill FROM med WHERE column_name = 'alco') AS INTEGER)) AS alco, coalesce(active, CAST((SELECT fill FROM med WHERE column_name = 'active') AS INTEGER)) AS active, cardio FROM base),
bnd_long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(height_m AS DOUBLE) AS height_m, CAST(weight AS DOUBLE) AS weight, CAST(ap_hi AS DOUBLE) AS ap_hi, CAST(ap_lo AS DOUBLE) AS ap_lo FROM filled) ON age, height_m, weight, ap_hi, ap_lo INTO NAME column_name VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
bnd_cnt AS (SELECT column_name, value, count(*) AS c FROM bnd_long GROUP BY ALL),
bnd_cum AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value) AS cum, sum(c) OVER (PARTITION BY column_name) AS n FROM bnd_cnt),
bnd_q AS (SELECT column_name, min(value) FILTER (WHERE cum >= ceil(0.025 * n)) AS q_low, min(value) FILTER (WHERE cum >= ceil(0.975 * n)) AS q_high FROM bnd_cum GROUP BY column_name),
bnd AS (SELECT cols.column_name, q.q_low, q.q_high FROM (VALUES ('age'), ('height_m'), ('weight'), ('ap_hi'), ('ap_lo')) AS cols(column_name) LEFT JOIN bnd_q AS q USING (column_name)),
kept AS (SELECT * FROM filled WHERE age BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'age') AND (SELECT q_high FROM bnd WHERE column_name = 'age') AND height_m BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'height_m') AND (SELECT q_high FROM bnd WHERE column_name = 'height_m') AND weight BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'weight') AND (SELECT q_high FROM bnd WHERE column_name = 'weight') AND ap_hi BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'ap_hi') AND (SELECT q_high FROM bnd WHERE column_name = 'ap_hi') AND ap_lo BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'ap_lo') AND (SELECT q_high FROM bnd WHERE column_name = 'ap_lo'))
SELECT record_id, age, gender, cholesterol, gluc, smoke, alco, active,
  CASE WHEN height_m = 0 THEN NULL ELSE weight / (height_m * height_m) END AS bmi,
  (2e0 * ap_lo + ap_hi) / 3e0 AS mean_ap, CAST(cardio AS DOUBLE) AS cardio
FROM kept
)
SELECT age, cardio, count(*)::BIGINT AS n FROM prepared GROUP BY ALL
