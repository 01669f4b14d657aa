-- Typed records of every loadable validator-info page.
WITH j AS (SELECT page_id, fetched_at,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.data') END AS d
           FROM feed_pages WHERE feed = 'validator_info' AND http_status = 200),
recs AS (SELECT page_id, fetched_at,
                unnest(CASE WHEN json_type(d) = 'ARRAY' THEN json_extract(d, '$[*]')
                            WHEN json_type(d) = 'OBJECT' THEN [d] END) AS r
         FROM j)
SELECT page_id, fetched_at,
       CAST(json_extract_string(r, '$.activationeligibilityepoch') AS DECIMAL(20,0)) AS activationeligibilityepoch,
       CAST(json_extract_string(r, '$.activationepoch') AS DECIMAL(20,0)) AS activationepoch,
       CAST(json_extract_string(r, '$.balance') AS BIGINT) AS balance,
       CAST(json_extract_string(r, '$.effectivebalance') AS BIGINT) AS effectivebalance,
       CAST(json_extract_string(r, '$.exitepoch') AS DECIMAL(20,0)) AS exitepoch,
       CAST(json_extract_string(r, '$.lastattestationslot') AS BIGINT) AS lastattestationslot,
       CAST(json_extract_string(r, '$.name') AS VARCHAR) AS name,
       CAST(json_extract_string(r, '$.pubkey') AS VARCHAR) AS pubkey,
       CAST(json_extract_string(r, '$.slashed') AS BOOLEAN) AS slashed,
       CAST(json_extract_string(r, '$.status') AS VARCHAR) AS status,
       CAST(json_extract_string(r, '$.validatorindex') AS BIGINT) AS validatorindex,
       CAST(json_extract_string(r, '$.withdrawableepoch') AS DECIMAL(20,0)) AS withdrawableepoch,
       CAST(json_extract_string(r, '$.withdrawalcredentials') AS VARCHAR) AS withdrawalcredentials
FROM recs
