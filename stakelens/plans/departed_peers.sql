-- Stored peers without a connectable document.
SELECT node_id, ip, user_agent_name, nw_last_updated FROM peers
WHERE node_id NOT IN (SELECT node_id FROM peer_docs WHERE is_connectable AND node_id IS NOT NULL)
