-- Pages that cannot load, with the reason.
SELECT page_id, feed, http_status, reason FROM (
  SELECT page_id, feed, http_status,
         CASE WHEN http_status <> 200 THEN 'status'
              WHEN feed = 'blocks' AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END) THEN 'malformed'
              WHEN feed <> 'blocks' AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                             AND coalesce(json_type(body, '$.data') IN ('ARRAY', 'OBJECT'), false) ELSE false END) THEN 'malformed'
         END AS reason
  FROM feed_pages) t
WHERE reason IS NOT NULL
