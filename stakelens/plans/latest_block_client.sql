-- Client of each proposer's latest block.
SELECT validator_index AS proposer_index, client AS predicted_client FROM (SELECT b.proposer_index AS validator_index, b.predicted_client AS client
  FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) b
  JOIN (SELECT proposer_index, max(slot) AS slot FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) x GROUP BY proposer_index) m
    USING (proposer_index, slot)) t
