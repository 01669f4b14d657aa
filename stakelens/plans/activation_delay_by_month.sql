-- Mean days from first deposit to activation, by month of first deposit.
WITH f AS (SELECT validator, min(block_time) AS first_deposit FROM (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits) d GROUP BY 1),
a AS (SELECT lower(pubkey) AS k, min(activationepoch) AS ae FROM (SELECT DISTINCT * FROM validator_records) v
      WHERE activationepoch <> 18446744073709551615 GROUP BY 1)
SELECT CAST(date_trunc('month', first_deposit) AS DATE) AS deposit_month, count(*) AS validators,
       avg((1606824023 + 384 * CAST(ae AS BIGINT)) - epoch(first_deposit)) / 86400.0 AS avg_delay_days
FROM f JOIN a ON f.validator = a.k GROUP BY 1
