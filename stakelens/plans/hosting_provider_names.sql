-- Provider label of every organization.
SELECT organization, n AS asn_name, CASE WHEN n ILIKE '%AMAZON%' THEN 'Amazon' WHEN n ILIKE '%GOOGLE%' THEN 'Google' WHEN n ILIKE '%ORACLE%' THEN 'Oracle' WHEN n ILIKE '%MICROSOFT%' THEN 'Microsoft' WHEN n ILIKE 'CONTABO%' THEN 'Contabo' WHEN n ILIKE 'HETZNER%' THEN 'Hetzner Online GmbH' WHEN n ILIKE 'OVH%' THEN 'OVH SAS' WHEN n ILIKE 'ATT%' THEN 'Others' WHEN n ILIKE 'COMCAST%' THEN 'Others' WHEN n ILIKE 'UUNET%' THEN 'Others' WHEN n ILIKE 'TWC%' THEN 'Others' WHEN n ILIKE 'ASN%' THEN 'Others' WHEN n ILIKE '%Telekom%' THEN 'Others' WHEN n ILIKE '%Free SAS%' THEN 'Others' ELSE n END AS hosting_provider_name, count(*) AS networks
FROM (SELECT organization, replace(organization, ',', '-') AS n FROM asn_ranges) r
GROUP BY organization, n
