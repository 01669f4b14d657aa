-- Peer IPs never looked up.
SELECT DISTINCT ip FROM peers
WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM ip_clients WHERE ip IS NOT NULL)
