-- Distinct validator records.
SELECT DISTINCT * FROM validator_records
