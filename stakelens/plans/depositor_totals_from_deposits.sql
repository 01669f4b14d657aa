-- ETH per depositor, all time and since 2022-12-16 12:00 UTC.
SELECT depositor, CAST(sum(amount_gwei) AS DOUBLE) / 1e9 AS eth_deposited,
       CAST(coalesce(sum(amount_gwei) FILTER (WHERE block_time >= TIMESTAMPTZ '2022-12-16 12:00:00+00'), 0) AS DOUBLE) / 1e9
         AS eth_deposited_last_30days,
       count(*) AS deposits
FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d GROUP BY 1
