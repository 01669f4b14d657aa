-- Typed records of every loadable validator-performance page.
WITH j AS (SELECT page_id, fetched_at,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.data') END AS d
           FROM feed_pages WHERE feed = 'validator_performance' AND http_status = 200),
recs AS (SELECT page_id, fetched_at,
                unnest(CASE WHEN json_type(d) = 'ARRAY' THEN json_extract(d, '$[*]')
                            WHEN json_type(d) = 'OBJECT' THEN [d] END) AS r
         FROM j)
SELECT page_id, fetched_at,
       CAST(json_extract_string(r, '$.balance') AS BIGINT) AS balance,
       CAST(json_extract_string(r, '$.performance1d') AS BIGINT) AS performance1d,
       CAST(json_extract_string(r, '$.performance31d') AS BIGINT) AS performance31d,
       CAST(json_extract_string(r, '$.performance365d') AS BIGINT) AS performance365d,
       CAST(json_extract_string(r, '$.performance7d') AS BIGINT) AS performance7d,
       CAST(json_extract_string(r, '$.rank7d') AS BIGINT) AS rank7d,
       CAST(json_extract_string(r, '$.validatorindex') AS BIGINT) AS validatorindex
FROM recs
