-- IPs held by several peers.
SELECT ip, count(*) AS peers, count(DISTINCT user_agent_name) AS consensus_clients
FROM peers GROUP BY 1 HAVING count(*) > 1
