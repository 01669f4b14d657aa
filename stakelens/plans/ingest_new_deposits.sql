-- Distinct completed deposit records above the stored block cursor.
SELECT DISTINCT r.block_number AS block_number,
       CAST(strptime(regexp_replace(trim(r.block_time), '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS block_time,
       '0x' || lower(substr(r.depositor, 3)) AS depositor,
       '0x' || lower(substr(r.validator, 3)) AS validator,
       '0x' || lower(substr(r.withdrawal_credential, 3)) AS withdrawal_credential
FROM (SELECT unnest(from_json(json_extract(body, '$.result.rows'),
        '[{"block_number":"BIGINT","block_time":"VARCHAR","depositor":"VARCHAR","validator":"VARCHAR","withdrawal_credential":"VARCHAR"}]')) AS r
      FROM remote_results WHERE query_id = 4100587 AND state = 'QUERY_STATE_COMPLETED' AND json_valid(body)) x
WHERE r.block_number IS NOT NULL
  AND r.block_number > (SELECT coalesce(max(block_number), 11052984) FROM deposits)
