SELECT
    coalesce(region, 'ALL') AS region, count(*) AS wells,
    100 * count(operator_name) / nullif(wells, 0) AS operator_pct,
    100 * count(field) / nullif(wells, 0) AS field_pct,
    100 * count(status) / nullif(wells, 0) AS status_pct,
    100 * count(spud_date) / nullif(wells, 0) AS spud_pct,
    min(spud_date) AS first_spud, max(spud_date) AS last_spud,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM ingest_well_register AS w
GROUP BY ROLLUP (w.region)
