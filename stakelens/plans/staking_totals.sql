-- First records of the latest completed totals datasets.
SELECT v.n AS num_validators, d.n AS total_depositors
FROM (SELECT CAST(json_extract(body, '$.result.rows[0].num_validators') AS BIGINT) AS n FROM (SELECT body FROM remote_results
  WHERE query_id = 4101106 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) a
      WHERE json_extract(body, '$.result.rows[0]') IS NOT NULL) v,
     (SELECT CAST(json_extract(body, '$.result.rows[0].total_depositors') AS BIGINT) AS n FROM (SELECT body FROM remote_results
  WHERE query_id = 4101131 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) b
      WHERE json_extract(body, '$.result.rows[0]') IS NOT NULL) d
