-- Average, lowest and highest return per latest client.
SELECT client, count(DISTINCT validator) AS validators, avg(apr) AS avg_apr, min(apr) AS min_apr, max(apr) AS max_apr
FROM (SELECT DISTINCT * FROM (SELECT l.client, l.validator_index AS validator, CAST(r.performance31d * 12 AS DOUBLE) / 32000000000 AS apr, TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM (SELECT b.proposer_index AS validator_index, b.predicted_client AS client
  FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) b
  JOIN (SELECT proposer_index, max(slot) AS slot FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) x GROUP BY proposer_index) m
    USING (proposer_index, slot)) l JOIN validator_returns r ON l.validator_index = r.validatorindex) t) x GROUP BY 1
