-- ETH per entity since 2022-12-15 12:00 UTC versus before.
SELECT staking_entity,
  CAST(coalesce(sum(amount_gwei) FILTER (WHERE block_time >= TIMESTAMPTZ '2022-12-15 12:00:00+00'), 0) AS DOUBLE) / 1e9 AS eth_recent,
  CAST(coalesce(sum(amount_gwei) FILTER (WHERE block_time < TIMESTAMPTZ '2022-12-15 12:00:00+00'), 0) AS DOUBLE) / 1e9 AS eth_prior,
  count(*) FILTER (WHERE block_time >= TIMESTAMPTZ '2022-12-15 12:00:00+00') AS deposits_recent,
  count(*) FILTER (WHERE block_time < TIMESTAMPTZ '2022-12-15 12:00:00+00') AS deposits_prior
FROM (SELECT d.*, coalesce(l.label, 'Unknown') AS staking_entity
  FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d LEFT JOIN depositor_labels l ON d.depositor = lower(l.depositor)) e GROUP BY 1
