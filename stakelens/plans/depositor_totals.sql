-- Latest completed per-depositor totals.
SELECT r.depositor AS depositor, r.eth_deposited AS eth_deposited, r.eth_deposited_last_30days AS eth_deposited_last_30days
FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"depositor":"VARCHAR","eth_deposited":"DOUBLE","eth_deposited_last_30days":"DOUBLE"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100742 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x
