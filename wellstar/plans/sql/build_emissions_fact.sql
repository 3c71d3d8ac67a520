SELECT
    date_key, coalesce(region, 'Puits hors référentiel AER') AS region, scope,
    sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes, sum(co2eq_total) AS co2eq_total
FROM build_emissions
LEFT JOIN build_well_dim USING (uwi)
GROUP BY ALL
