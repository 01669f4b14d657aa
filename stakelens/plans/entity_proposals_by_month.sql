-- Blocks per month and entity of the proposer.
WITH ie AS (SELECT DISTINCT v.validatorindex, e.staking_entity
            FROM (SELECT d.*, coalesce(l.label, 'Unknown') AS staking_entity
  FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d LEFT JOIN depositor_labels l ON d.depositor = lower(l.depositor)) e JOIN validator_records v ON e.validator = lower(v.pubkey))
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER)) AS DATE) AS month, ie.staking_entity, count(*) AS proposals
FROM block_guesses b JOIN ie ON b.proposer_index = ie.validatorindex
GROUP BY 1, 2
