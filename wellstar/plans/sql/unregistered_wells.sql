SELECT min(uwi) AS uwi, min(date_key) AS first_key, sum(volume_boe) AS production_boe
FROM marketed_lines
WHERE well_key NOT IN (SELECT uwi FROM ingest_well_register)
GROUP BY well_key
