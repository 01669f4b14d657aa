-- Peers per client name and version with the version's share of its client.
WITH c AS (SELECT user_agent_name, user_agent_version, count(*) AS nodes FROM peers GROUP BY 1, 2)
SELECT user_agent_name, user_agent_version, nodes,
       nodes / sum(nodes) OVER (PARTITION BY user_agent_name) AS share_of_client
FROM c
