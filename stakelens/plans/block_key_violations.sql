-- Keys a naive append of stored rows and landed elements would repeat.
WITH k AS (SELECT proposer_index, slot, predicted_client AS client FROM block_guesses
           UNION ALL SELECT proposer_index, slot, best_guess_single FROM (SELECT page_id, fetched_at, e.proposer_index AS proposer_index, e.slot AS slot,
       e.best_guess_single AS best_guess_single, e.best_guess_multi AS best_guess_multi,
       CASE WHEN e.best_guess_single IS NOT NULL THEN e.probability_map[e.best_guess_single] END AS best_probability
FROM (SELECT page_id, fetched_at,
         unnest(from_json(body, '[{"proposer_index":"BIGINT","slot":"BIGINT","best_guess_single":"VARCHAR","best_guess_multi":"VARCHAR","probability_map":"MAP(VARCHAR, DOUBLE)"}]')) AS e
  FROM feed_pages
  WHERE feed = 'blocks' AND http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END)) d) e)
SELECT proposer_index, slot, count(*) AS occurrences, count(DISTINCT client) AS clients
FROM k WHERE proposer_index IS NOT NULL AND slot IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
