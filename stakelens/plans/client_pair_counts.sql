-- Peers per consensus and execution client (left join on ip).
SELECT p.user_agent_name AS consensus_client, c.client_name AS execution_client,
       count(*) AS total_nodes, max(p.last_updated) AS last_updated
FROM peers p LEFT JOIN ip_clients c ON p.ip = c.ip
GROUP BY 1, 2
