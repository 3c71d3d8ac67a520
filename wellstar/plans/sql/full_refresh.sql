SELECT
    region,
    (SELECT count(*) FROM build_well_dim AS w WHERE w.region = r.region) AS wells,
    count(date_key) AS months, sum(production_boe) AS production_boe,
    sum(revenu_estime_cad) AS revenu_estime_cad, sum(opex_total_cad) AS opex_total_cad,
    sum(capex_total_cad) AS capex_total_cad,
    (SELECT sum(co2eq_total) FROM build_emissions_fact AS e WHERE e.region = r.region) AS co2eq_total
FROM build_region_dim AS r
LEFT JOIN build_monthly_kpis USING (region)
GROUP BY r.region
