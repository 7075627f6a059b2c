-- P(class 1) of every distinct logged row.
SELECT DISTINCT run_id, record_id, probability[2] AS p1 FROM (SELECT DISTINCT * FROM score_log)
