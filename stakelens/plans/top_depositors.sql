-- Depositors by distinct validators funded, rank 20 and above with ties.
WITH c AS (SELECT depositor, count(DISTINCT validator) AS validators FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d GROUP BY 1),
r AS (SELECT depositor, validators, CAST(rank() OVER (ORDER BY validators DESC) AS INTEGER) AS depositor_rank FROM c)
SELECT * FROM r WHERE depositor_rank <= 20
