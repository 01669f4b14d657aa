-- Proposers per first and latest client.
WITH e AS (SELECT proposer_index, arg_min_null(predicted_client, slot) AS first_client,
                  arg_max_null(predicted_client, slot) AS latest_client
           FROM (SELECT * FROM block_guesses WHERE proposer_index IS NOT NULL AND slot IS NOT NULL) b GROUP BY 1)
SELECT first_client, latest_client, count(*) AS validators FROM e GROUP BY 1, 2
