WITH records AS (
    SELECT validatorindex, pubkey, status, balance FROM validator_records WHERE validatorindex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY validatorindex ORDER BY balance DESC NULLS LAST, pubkey, status NULLS FIRST) = 1
), made AS (
    SELECT lower(substr(validator, 3)) AS validator, min(block_time) AS first_deposit, sum(amount_gwei) / 1e9 AS deposited_eth,
           min((block_number, '0x' || lower(substr(depositor, 3))))[2] AS depositor
    FROM (SELECT DISTINCT * FROM deposits) GROUP BY 1
), clients AS (
    SELECT proposer_index, max_by(predicted_client, slot) AS client, count(*) AS blocks FROM block_guesses GROUP BY 1
)
SELECT r.validatorindex AS validator_index, pubkey, status, balance / 1e9 AS balance_eth, first_deposit, deposited_eth, depositor,
       coalesce((SELECT min(label) FROM depositor_labels l WHERE lower(l.depositor) = made.depositor), 'Unknown') AS staking_entity,
       (SELECT max(performance31d) FROM validator_returns v WHERE v.validatorindex = r.validatorindex) * 12 / 32000000000 AS apr,
       client, coalesce(blocks, 0) AS blocks
FROM records r
LEFT JOIN made ON made.validator = lower(substr(pubkey, 3))
LEFT JOIN clients ON proposer_index = r.validatorindex
