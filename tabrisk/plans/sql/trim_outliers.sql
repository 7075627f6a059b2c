-- Current records with the five measurements inside their exact [2.5%, 97.5%] quantiles.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn FROM checkups) WHERE rn = 1),
bnd_long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight, CAST(ap_hi AS DOUBLE) AS ap_hi, CAST(ap_lo AS DOUBLE) AS ap_lo FROM cur) ON age, height, weight, ap_hi, ap_lo INTO NAME column_name VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
bnd_cnt AS (SELECT column_name, value, count(*) AS c FROM bnd_long GROUP BY ALL),
bnd_cum AS (SELECT column_name, value, sum(c) OVER (PARTITION BY column_name ORDER BY value) AS cum, sum(c) OVER (PARTITION BY column_name) AS n FROM bnd_cnt),
bnd_q AS (SELECT column_name, min(value) FILTER (WHERE cum >= ceil(0.025 * n)) AS q_low, min(value) FILTER (WHERE cum >= ceil(0.975 * n)) AS q_high FROM bnd_cum GROUP BY column_name),
bnd AS (SELECT cols.column_name, q.q_low, q.q_high FROM (VALUES ('age'), ('height'), ('weight'), ('ap_hi'), ('ap_lo')) AS cols(column_name) LEFT JOIN bnd_q AS q USING (column_name))
SELECT * FROM cur WHERE age BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'age') AND (SELECT q_high FROM bnd WHERE column_name = 'age') AND NOT isnan(age) AND height BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'height') AND (SELECT q_high FROM bnd WHERE column_name = 'height') AND NOT isnan(height) AND weight BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'weight') AND (SELECT q_high FROM bnd WHERE column_name = 'weight') AND NOT isnan(weight) AND ap_hi BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'ap_hi') AND (SELECT q_high FROM bnd WHERE column_name = 'ap_hi') AND NOT isnan(ap_hi) AND ap_lo BETWEEN (SELECT q_low FROM bnd WHERE column_name = 'ap_lo') AND (SELECT q_high FROM bnd WHERE column_name = 'ap_lo') AND NOT isnan(ap_lo)
