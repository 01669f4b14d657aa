-- Blocks per UTC day and client.
SELECT DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER) AS slot_date, predicted_client, count(*) AS total_proposals
FROM block_guesses GROUP BY 1, 2
