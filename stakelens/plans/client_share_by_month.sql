-- Blocks and block share per month and client over all stored blocks.
WITH c AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER)) AS DATE) AS month,
         predicted_client, count(*) AS blocks
  FROM block_guesses GROUP BY 1, 2)
SELECT month, predicted_client, blocks, blocks / sum(blocks) OVER (PARTITION BY month) AS share FROM c
