-- Fields of every record of completed executions, values as JSON text (strings unquoted).
WITH r AS (
  SELECT execution_id, query_id, submitted_at,
         unnest(json_extract(body, '$.result.rows[*]')) AS rec,
         unnest(range(CAST(json_array_length(body, '$.result.rows') AS BIGINT))) AS row_pos
  FROM remote_results
  WHERE state = 'QUERY_STATE_COMPLETED' AND json_valid(body))
SELECT execution_id, query_id, submitted_at, CAST(row_pos AS INTEGER) AS row_pos, k AS field,
       CASE WHEN json_type(rec, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(rec, '$."' || k || '"')
            WHEN json_type(rec, '$."' || k || '"') = 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$."' || k || '"') AS VARCHAR) END AS value
FROM r, unnest(json_keys(rec)) AS t(k)
