SELECT
    operator_name, region, status, count(*) AS wells, count(*) FILTER (inactive) AS inactive_wells,
    inactive_wells / wells AS inactive_share, min(spud_date) FILTER (inactive) AS oldest_inactive_spud
FROM (SELECT *, uwi NOT IN (SELECT well_key FROM marketed_lines) AS inactive FROM ingest_well_register)
GROUP BY operator_name, region, status
