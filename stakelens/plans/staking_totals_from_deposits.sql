-- Validator, depositor and ETH totals of the distinct deposits.
SELECT count(DISTINCT validator) AS num_validators, count(DISTINCT depositor) AS total_depositors,
       count(DISTINCT validator) * 32 AS eth_deposited, CAST(sum(amount_gwei) AS DOUBLE) / 1e9 AS eth_amount
FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d
