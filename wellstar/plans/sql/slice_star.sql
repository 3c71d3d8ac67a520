WITH chosen AS (
    SELECT * FROM report_lines
    WHERE status IN ('ACTIVE', 'SUSPENDED') AND product_type <> 'COND' AND operator_name IS NOT NULL
)
SELECT
    region, date_key,
    (SELECT sum(volume_boe) FROM chosen WHERE region = g.region AND date_key = g.date_key) AS production_boe,
    (SELECT count(DISTINCT uwi) FROM chosen WHERE region = g.region AND date_key = g.date_key) AS producing_wells,
    (SELECT sum(k.production_boe) FROM build_monthly_kpis AS k
        WHERE region = g.region AND date_key = g.date_key) AS kpi_boe,
    (SELECT sum(co2_tonnes) FROM build_emissions_fact
        WHERE region = g.region AND date_key = g.date_key) AS emissions_co2,
    (SELECT count(operator_name) FROM build_well_dim
        WHERE region = g.region AND status = 'ABANDONED') AS abandoned_wells
FROM (
    SELECT region, unnest((SELECT list(date_key) FROM build_date_dim WHERE annee = 2025)) AS date_key
    FROM build_region_dim
    WHERE region IN ('Nord', 'Central')
) AS g
