-- Joined deposits per staking entity and latest client.
SELECT coalesce(l.label, 'Unknown') AS staking_entity, lc.client, count(*) AS tot_validators, TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM (SELECT '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator FROM deposits) d
LEFT JOIN depositor_labels l ON d.depositor = lower(l.depositor)
JOIN (SELECT DISTINCT * FROM validator_records) v ON d.validator = lower(v.pubkey)
JOIN (SELECT b.proposer_index AS validator_index, b.predicted_client AS client
  FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) b
  JOIN (SELECT proposer_index, max(slot) AS slot FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) x GROUP BY proposer_index) m
    USING (proposer_index, slot)) lc ON v.validatorindex = lc.validator_index
GROUP BY 1, 2
