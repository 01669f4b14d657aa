-- Latest lookup per ip; a hit wins a tie, then greater id and name.
SELECT ip, client_id, client_name, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY last_updated DESC, (client_name <> '') DESC,
                                client_id DESC, client_name DESC) AS rn
  FROM ip_clients WHERE ip IS NOT NULL) t
WHERE rn = 1
