-- ETH per raw label from the latest depositor totals; NULL label shown as 'Others'.
WITH t AS (SELECT r.depositor AS depositor, r.eth_deposited AS e, r.eth_deposited_last_30days AS e30
           FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"depositor":"VARCHAR","eth_deposited":"DOUBLE","eth_deposited_last_30days":"DOUBLE"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100742 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x)
SELECT coalesce(l.label, 'Others') AS depositor_label, min(l.depositor_type) AS depositor_type,
       sum(t.e) AS total_eth_deposited, sum(t.e30) AS eth_deposited_last_30days
FROM t LEFT JOIN depositor_labels l ON lower(t.depositor) = lower(l.depositor)
GROUP BY l.label
