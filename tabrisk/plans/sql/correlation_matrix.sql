-- Pearson r of every ordered pair of the nine prepared features.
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
SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'age' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(age::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN age::DOUBLE END) * stddev_samp(CASE WHEN age IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gender' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(gender::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gender::DOUBLE END) * stddev_samp(CASE WHEN gender IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'cholesterol' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(cholesterol::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN cholesterol::DOUBLE END) * stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'gluc' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(gluc::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gluc::DOUBLE END) * stddev_samp(CASE WHEN gluc IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'smoke' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(smoke::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN smoke::DOUBLE END) * stddev_samp(CASE WHEN smoke IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'alco' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(alco::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN alco::DOUBLE END) * stddev_samp(CASE WHEN alco IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'active' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(active::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN active::DOUBLE END) * stddev_samp(CASE WHEN active IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'bmi' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(bmi::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN bmi::DOUBLE END) * stddev_samp(CASE WHEN bmi IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'age' AS col_b, CASE WHEN stddev_samp(CASE WHEN age IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN age::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, age::DOUBLE) / (stddev_samp(CASE WHEN age IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN age::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'gender' AS col_b, CASE WHEN stddev_samp(CASE WHEN gender IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gender::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, gender::DOUBLE) / (stddev_samp(CASE WHEN gender IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gender::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'cholesterol' AS col_b, CASE WHEN stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN cholesterol::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, cholesterol::DOUBLE) / (stddev_samp(CASE WHEN cholesterol IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN cholesterol::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'gluc' AS col_b, CASE WHEN stddev_samp(CASE WHEN gluc IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gluc::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, gluc::DOUBLE) / (stddev_samp(CASE WHEN gluc IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN gluc::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'smoke' AS col_b, CASE WHEN stddev_samp(CASE WHEN smoke IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN smoke::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, smoke::DOUBLE) / (stddev_samp(CASE WHEN smoke IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN smoke::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'alco' AS col_b, CASE WHEN stddev_samp(CASE WHEN alco IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN alco::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, alco::DOUBLE) / (stddev_samp(CASE WHEN alco IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN alco::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'active' AS col_b, CASE WHEN stddev_samp(CASE WHEN active IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN active::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, active::DOUBLE) / (stddev_samp(CASE WHEN active IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN active::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'bmi' AS col_b, CASE WHEN stddev_samp(CASE WHEN bmi IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN bmi::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, bmi::DOUBLE) / (stddev_samp(CASE WHEN bmi IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN bmi::DOUBLE END)) END AS r FROM prepared
UNION ALL
SELECT 'mean_ap' AS col_a, 'mean_ap' AS col_b, CASE WHEN stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN mean_ap::DOUBLE END) > 0 THEN covar_samp(mean_ap::DOUBLE, mean_ap::DOUBLE) / (stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN mean_ap::DOUBLE END) * stddev_samp(CASE WHEN mean_ap IS NOT NULL THEN mean_ap::DOUBLE END)) END AS r FROM prepared
