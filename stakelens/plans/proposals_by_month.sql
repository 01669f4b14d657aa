-- Blocks per month and client from 2022-07-01 on (six months before the as-of month).
SELECT CAST(date_trunc('month', slot_date) AS DATE) AS proposal_month, predicted_client,
       count(*) AS total_proposals, TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM (SELECT predicted_client, DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER) AS slot_date FROM block_guesses) b
WHERE slot_date >= DATE '2022-07-01'
GROUP BY 1, 2
