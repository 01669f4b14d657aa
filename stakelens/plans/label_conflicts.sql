-- Addresses with more than one distinct (label, type) pair.
SELECT lower(depositor) AS depositor, count(DISTINCT label) AS labels, count(*) AS row_count
FROM depositor_labels GROUP BY 1
HAVING count(DISTINCT {'l': label, 't': depositor_type}) > 1
