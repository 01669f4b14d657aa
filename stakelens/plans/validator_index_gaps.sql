-- Runs of missing indexes between the smallest and greatest present index.
WITH v AS (SELECT DISTINCT 'validator_records' AS target, validatorindex AS i FROM validator_records WHERE validatorindex IS NOT NULL
           UNION ALL SELECT DISTINCT 'validator_returns', validatorindex FROM validator_returns WHERE validatorindex IS NOT NULL),
l AS (SELECT target, i, lag(i) OVER (PARTITION BY target ORDER BY i) AS p FROM v)
SELECT target, p + 1 AS first_missing, i - 1 AS last_missing, i - p - 1 AS missing FROM l WHERE i - p > 1
