WITH marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND predicted_client IS NOT DISTINCT FROM lag(predicted_client) OVER w THEN 0 ELSE 1 END AS change
    FROM block_guesses
    WHERE proposer_index IS NOT NULL AND slot IS NOT NULL
    WINDOW w AS (PARTITION BY proposer_index ORDER BY slot, predicted_client NULLS FIRST)
), numbered AS (
    SELECT *, sum(change) OVER (PARTITION BY proposer_index ORDER BY slot, predicted_client NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM marked
), runs AS (
    SELECT proposer_index, run, any_value(predicted_client) AS client, min(slot) AS from_slot, count(*) AS blocks FROM numbered GROUP BY ALL
)
SELECT proposer_index AS validator_index, client, from_slot, lead(from_slot) OVER (PARTITION BY proposer_index ORDER BY run) AS until_slot, blocks
FROM runs
