-- Per clinic and UTC examination month: receipt delays in days and lines more than 7 days late.
WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM checkups) WHERE rn = 1),
d AS (SELECT site_code, date_trunc('month', CAST(timezone('UTC', examined_at) AS DATE)) AS exam_month,
  (epoch_us(received_at) - epoch_us(examined_at)) / 86400000000.0 AS delay_days FROM l WHERE examined_at IS NOT NULL)
SELECT site_code, CAST(exam_month AS DATE) AS exam_month, count(*)::BIGINT AS rows, avg(delay_days) AS mean_delay_days,
  max(delay_days) AS max_delay_days, count_if(delay_days > 7)::BIGINT AS late_rows FROM d GROUP BY ALL
