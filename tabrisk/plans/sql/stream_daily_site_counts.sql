-- Lines (copies once) and distinct records per clinic and UTC examination day.
SELECT site_code, CAST(timezone('UTC', examined_at) AS DATE) AS exam_date,
  count(DISTINCT (source_file, line_no))::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS records
FROM checkups WHERE examined_at IS NOT NULL GROUP BY ALL
