-- Deposited keys without a validator record.
SELECT validator, count(*) AS deposits, CAST(sum(amount_gwei) AS DOUBLE) / 1e9 AS eth, min(block_time) AS first_block_time
FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d
WHERE validator NOT IN (SELECT lower(pubkey) FROM validator_records WHERE pubkey IS NOT NULL)
GROUP BY 1
