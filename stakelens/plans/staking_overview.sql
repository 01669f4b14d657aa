-- Totals and one-month growth ratios (cut 2022-12-15 12:00 UTC).
WITH v AS (SELECT CAST(strptime(regexp_replace(trim(r.first_deposit_week), '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS w, r.validator_count AS n
           FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"first_deposit_week":"VARCHAR","validator_count":"BIGINT"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100213 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x),
d AS (SELECT CAST(strptime(regexp_replace(trim(r.week), '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS w, r.depositor_count AS n
      FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'), '[{"week":"VARCHAR","depositor_count":"BIGINT"}]')) AS r FROM (SELECT body FROM remote_results
  WHERE query_id = 4100913 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) l
  WHERE json_valid(body)) x),
vs AS (SELECT sum(CASE WHEN w >= TIMESTAMP '2022-12-15 12:00:00' THEN n ELSE 0 END) AS new_v,
              sum(CASE WHEN w < TIMESTAMP '2022-12-15 12:00:00' THEN n ELSE 0 END) AS prev_v FROM v),
ds AS (SELECT sum(CASE WHEN w >= TIMESTAMP '2022-12-15 12:00:00' THEN n ELSE 0 END) AS new_d,
              sum(CASE WHEN w < TIMESTAMP '2022-12-15 12:00:00' THEN n ELSE 0 END) AS prev_d FROM d),
t AS (SELECT v.n AS num_validators, d.n AS total_depositors
      FROM (SELECT CAST(json_extract(body, '$.result.rows[0].num_validators') AS BIGINT) AS n FROM (SELECT body FROM remote_results
  WHERE query_id = 4101106 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) a
            WHERE json_extract(body, '$.result.rows[0]') IS NOT NULL) v,
           (SELECT CAST(json_extract(body, '$.result.rows[0].total_depositors') AS BIGINT) AS n FROM (SELECT body FROM remote_results
  WHERE query_id = 4101131 AND state = 'QUERY_STATE_COMPLETED'
  ORDER BY submitted_at DESC, execution_id DESC LIMIT 1) b
            WHERE json_extract(body, '$.result.rows[0]') IS NOT NULL) d)
SELECT num_validators, total_depositors, num_validators * 32 AS eth_deposited,
       CAST(new_d AS DOUBLE) / nullif(CAST(prev_d AS DOUBLE), 0) AS depositor_change,
       CAST(new_v AS DOUBLE) / nullif(CAST(prev_v AS DOUBLE), 0) AS validator_change,
       TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM t, vs, ds
