-- First 150 unmapped IPs in byte order.
SELECT ip, CAST(batch_pos AS INTEGER) AS batch_pos
FROM (SELECT ip, row_number() OVER (ORDER BY ip) AS batch_pos FROM (SELECT DISTINCT ip FROM peers
WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM ip_clients WHERE ip IS NOT NULL)) u) t
WHERE batch_pos <= 150
