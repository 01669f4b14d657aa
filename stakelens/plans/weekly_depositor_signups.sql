-- Latest completed weekly depositor sign-up series.
SELECT CAST(strptime(regexp_replace(trim(r.week), '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS week, r.depositor_count AS depositor_count
FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"week":"VARCHAR","depositor_count":"BIGINT"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100913 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x
