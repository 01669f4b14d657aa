-- Validators per entity and status, with slashed counts.
SELECT staking_entity, v.status, count(DISTINCT v.validatorindex) AS validators,
       count(DISTINCT v.validatorindex) FILTER (WHERE v.slashed) AS slashed
FROM (SELECT d.*, coalesce(l.label, 'Unknown') AS staking_entity
  FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d LEFT JOIN depositor_labels l ON d.depositor = lower(l.depositor)) e JOIN (SELECT DISTINCT * FROM validator_records) v ON e.validator = lower(v.pubkey)
GROUP BY 1, 2
