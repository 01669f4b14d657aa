WITH pairs AS (
    SELECT DISTINCT lower(substr(depositor, 3)) AS depositor, lower(substr(validator, 3)) AS validator FROM deposits
    WHERE depositor IS NOT NULL AND validator IS NOT NULL
), held AS (
    SELECT label, CASE WHEN label IS NULL THEN pairs.depositor END AS unlabelled, count(DISTINCT validator) AS validators
    FROM pairs LEFT JOIN (FROM depositor_labels WHERE label IS NOT NULL) l ON lower(l.depositor) = '0x' || pairs.depositor
    GROUP BY ALL
), summed AS (
    SELECT row_number() OVER w AS place, sum(validators) OVER w AS running, sum(validators) OVER () AS total
    FROM held WINDOW w AS (ORDER BY validators DESC, label, unlabelled ROWS UNBOUNDED PRECEDING)
)
SELECT part || '/' || whole AS threshold, min(place) AS entities, min(running)::DOUBLE / any_value(total) AS share
FROM summed, (VALUES (1, 3), (1, 2), (2, 3)) t(part, whole)
WHERE whole * running > part * total
GROUP BY ALL
