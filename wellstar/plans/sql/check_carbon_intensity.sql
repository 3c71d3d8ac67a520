SELECT
    *,
    co2_tonnes / nullif(production_boe, 0) AS intensite_carbone,
    co2_tonnes / nullif(sum(co2_tonnes) OVER (), 0) AS co2_share,
    if(region = 'Puits hors référentiel AER', co2_share > 0.10,
        intensite_carbone NOT BETWEEN 0.005 AND 0.080) IS TRUE AS failed
FROM (
    SELECT region, sum(production_boe) AS production_boe, sum(co2_tonnes) AS co2_tonnes
    FROM build_monthly_kpis
    GROUP BY ALL
)
