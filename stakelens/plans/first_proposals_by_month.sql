-- Validators by month and client of their first block, first blocks from 2022-07-01 on.
WITH b AS (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL),
first AS (SELECT b.* FROM b JOIN (SELECT proposer_index, min(slot) AS slot FROM b GROUP BY 1) m USING (proposer_index, slot)),
dated AS (SELECT proposer_index, predicted_client, DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER) AS slot_date FROM first)
SELECT CAST(date_trunc('month', slot_date) AS DATE) AS first_proposal_month, predicted_client,
       count(DISTINCT proposer_index) AS total_validators, TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM dated WHERE slot_date >= DATE '2022-07-01'
GROUP BY 1, 2
