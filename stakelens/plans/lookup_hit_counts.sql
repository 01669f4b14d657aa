-- Attempts and hits per lookup run.
SELECT last_updated, count(*) AS attempts,
       count(*) FILTER (WHERE client_name <> '' AND client_name IS NOT NULL) AS hits,
       count(DISTINCT ip) AS distinct_ips
FROM ip_clients GROUP BY 1
