SELECT *, production_boe / nullif(sum(production_boe) OVER (PARTITION BY role_name), 0) AS region_share
FROM (
    SELECT
        role_name, region,
        (SELECT count(*) FROM build_well_dim WHERE region = g.region) AS wells,
        (SELECT count(*) FROM report_lines WHERE region = g.region) AS fact_lines,
        (SELECT sum(volume_boe) FROM report_lines WHERE region = g.region) AS production_boe,
        (SELECT sum(k.production_boe) FROM build_monthly_kpis AS k WHERE region = g.region) AS kpi_boe,
        (SELECT sum(co2_tonnes) FROM build_emissions_fact WHERE region = g.region) AS emissions_co2
    FROM (SELECT region, unnest(['Nord', 'Sud', 'Admin']) AS role_name FROM build_region_dim) AS g
    WHERE role_name IN (region, 'Admin')
)
