-- Per clinic: distinct lines, records, and shares of lines with a missing or implausible value.
WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM checkups) WHERE rn = 1)
SELECT site_code, count(*)::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS records,
  count_if(age IS NULL OR gender IS NULL OR height IS NULL OR weight IS NULL OR ap_hi IS NULL OR ap_lo IS NULL
    OR cholesterol IS NULL OR gluc IS NULL OR smoke IS NULL OR alco IS NULL OR active IS NULL OR cardio IS NULL
    OR isnan(weight)) / count(*) AS missing_share,
  count_if(coalesce(age < 3650 OR age > 43830, false) OR coalesce(height < 100 OR height > 250, false)
    OR coalesce(NOT isnan(weight) AND (weight < 20 OR weight > 300), false) OR coalesce(ap_hi < 50 OR ap_hi > 300, false)
    OR coalesce(ap_lo < 30 OR ap_lo > 200, false) OR coalesce(ap_lo > ap_hi, false)) / count(*) AS implausible_share
FROM l GROUP BY site_code
