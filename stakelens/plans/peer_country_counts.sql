-- Peers per country and client.
SELECT geo_location_country, user_agent_name, count(*) AS nodes FROM peers GROUP BY 1, 2
