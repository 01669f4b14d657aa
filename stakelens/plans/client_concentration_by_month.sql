-- Clients, leading client, its share and the Herfindahl-Hirschman index per month.
WITH c AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((1606824023 + 12 * slot) / 86400) AS INTEGER)) AS DATE) AS month,
         predicted_client, count(*) AS blocks
  FROM block_guesses GROUP BY 1, 2),
s AS (SELECT month, predicted_client, blocks / sum(blocks) OVER (PARTITION BY month) AS share FROM c)
SELECT month, count(*) AS clients, arg_max_null(predicted_client, {'s': share, 'c': predicted_client}) AS top_client,
       max(share) AS top_share, sum(share * share) AS hhi
FROM s GROUP BY month
