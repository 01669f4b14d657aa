-- Next 40 batches of 100 indexes per validator table.
WITH s AS (SELECT 'validator_records' AS target, coalesce(max(validatorindex), -1) + 1 AS start FROM validator_records
           UNION ALL SELECT 'validator_returns', coalesce(max(validatorindex), -1) + 1 FROM validator_returns)
SELECT target, CAST(k AS INTEGER) AS batch_no, start + 100 * k AS first_index, start + 100 * k + 99 AS last_index,
       replace(array_to_string(list_transform(range(start + 100 * k, start + 100 * k + 100), lambda x: CAST(x AS VARCHAR)), ','), ',', '%2C')
         AS index_list
FROM s, range(0, 40) AS r(k)
