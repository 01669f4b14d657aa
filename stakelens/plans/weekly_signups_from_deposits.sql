-- New validators and depositors per week of their first deposit.
WITH d AS (SELECT DISTINCT block_number, block_time, '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator,
         '0x' || lower(substr(withdrawal_credential, 3)) AS withdrawal_credential, amount_gwei
  FROM deposits),
v AS (SELECT date_trunc('week', min(block_time)) AS week FROM d GROUP BY validator),
p AS (SELECT date_trunc('week', min(block_time)) AS week FROM d GROUP BY depositor),
vc AS (SELECT week, count(*) AS n FROM v GROUP BY 1),
pc AS (SELECT week, count(*) AS n FROM p GROUP BY 1)
SELECT coalesce(vc.week, pc.week) AS week, coalesce(vc.n, 0) AS new_validators, coalesce(pc.n, 0) AS new_depositors
FROM vc FULL OUTER JOIN pc ON vc.week = pc.week
