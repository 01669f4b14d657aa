-- Validators and summed greatest balance per entity.
WITH b AS (SELECT validatorindex, max(balance) AS balance FROM validator_records GROUP BY 1),
j AS (SELECT DISTINCT e.staking_entity, v.validatorindex
      FROM (SELECT d.*, coalesce(l.label, 'Unknown') AS staking_entity
  FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d LEFT JOIN depositor_labels l ON d.depositor = lower(l.depositor)) e JOIN validator_records v ON e.validator = lower(v.pubkey))
SELECT staking_entity, count(*) AS validators, CAST(sum(b.balance) AS DOUBLE) / 1e9 AS balance_eth
FROM j JOIN b USING (validatorindex) GROUP BY 1
