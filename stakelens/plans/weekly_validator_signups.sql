-- Latest completed weekly validator sign-up series.
SELECT CAST(strptime(regexp_replace(trim(r.first_deposit_week), '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS first_deposit_week, r.validator_count AS validator_count
FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"first_deposit_week":"VARCHAR","validator_count":"BIGINT"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100213 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x
