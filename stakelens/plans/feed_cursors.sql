-- Load cursor of each incrementally loaded table.
SELECT 'block_guesses' AS target, CAST(coalesce(max(slot), -1) AS BIGINT) AS cursor_value FROM block_guesses
UNION ALL SELECT 'validator_records', CAST(coalesce(max(validatorindex), -1) AS BIGINT) FROM validator_records
UNION ALL SELECT 'validator_returns', CAST(coalesce(max(validatorindex), -1) AS BIGINT) FROM validator_returns
UNION ALL SELECT 'deposits', CAST(coalesce(max(block_number), 11052984) AS BIGINT) FROM deposits
UNION ALL SELECT 'peers', CAST(coalesce(epoch(max(nw_last_updated)), 0) AS BIGINT) FROM peers
