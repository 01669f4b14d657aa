-- Return of each labelled deposit's validator.
SELECT l.label AS depositor_label, CAST(r.performance31d * 12 AS DOUBLE) / 32000000000 AS apr, TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM (SELECT '0x' || lower(substr(depositor, 3)) AS depositor, '0x' || lower(substr(validator, 3)) AS validator FROM deposits) d
JOIN depositor_labels l ON d.depositor = lower(l.depositor)
JOIN (SELECT DISTINCT * FROM validator_records) v ON d.validator = lower(v.pubkey)
JOIN validator_returns r ON v.validatorindex = r.validatorindex
