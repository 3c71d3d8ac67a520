WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([facility_id, from_to_id]) AS a, unnest([from_to_id, facility_id]) AS b
    FROM filings
    WHERE activity_id IN ('DISP', 'REC') AND facility_id IS NOT NULL AND length(from_to_id) = 7
), reached(facility_id, other) AS (
    SELECT a, a FROM (SELECT a FROM links UNION SELECT facility_id FROM filings) WHERE a IS NOT NULL
    UNION
    SELECT b, other FROM reached JOIN links ON a = facility_id WHERE other < b
)
SELECT
    facility_id, network_id, count(*) OVER network AS facilities,
    sum(coalesce(boe, 0)) OVER network AS network_boe, sum(coalesce(co2eq, 0)) OVER network AS network_co2eq
FROM (SELECT facility_id, min(other) AS network_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT facility_id, sum(volume_boe) AS boe FROM marketed_lines GROUP BY ALL) USING (facility_id)
LEFT JOIN (SELECT facility_id, sum(co2eq_total) AS co2eq FROM declared_lines GROUP BY ALL) USING (facility_id)
WINDOW network AS (PARTITION BY network_id)
