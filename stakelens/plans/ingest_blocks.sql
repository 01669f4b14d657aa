-- New (proposer, slot) pairs above the stored slot cursor, client from the first page holding them.
WITH e AS (SELECT page_id, fetched_at, e.proposer_index AS proposer_index, e.slot AS slot,
       e.best_guess_single AS best_guess_single, e.best_guess_multi AS best_guess_multi,
       CASE WHEN e.best_guess_single IS NOT NULL THEN e.probability_map[e.best_guess_single] END AS best_probability
FROM (SELECT page_id, fetched_at,
         unnest(from_json(body, '[{"proposer_index":"BIGINT","slot":"BIGINT","best_guess_single":"VARCHAR","best_guess_multi":"VARCHAR","probability_map":"MAP(VARCHAR, DOUBLE)"}]')) AS e
  FROM feed_pages
  WHERE feed = 'blocks' AND http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END)) d),
c AS (SELECT coalesce(max(slot), -1) AS cursor FROM block_guesses)
SELECT proposer_index, slot, arg_min_null(best_guess_single, page_id) AS predicted_client,
       TIMESTAMP '2023-01-15 12:00:00' AS last_updated
FROM e, c
WHERE proposer_index IS NOT NULL AND slot IS NOT NULL AND slot > c.cursor
GROUP BY proposer_index, slot
