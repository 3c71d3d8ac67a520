WITH well_months AS (
    SELECT uwi, date_key, sum(volume_boe) AS boe, sum(revenu_estime_cad) AS revenue, sum(opex_cad) AS opex
    FROM build_production_fact
    GROUP BY ALL
), first_costs AS (
    SELECT DISTINCT ON (uwi) uwi, date_key, capex FROM build_costs ORDER BY uwi, date_key
), totals AS (
    SELECT
        date_key, coalesce(region, 'Puits hors référentiel AER') AS region, sum(boe) AS production_boe,
        sum(revenue) AS revenu_estime_cad, sum(opex) AS opex_total_cad,
        coalesce(sum(capex), 0) AS capex_total_cad
    FROM well_months
    LEFT JOIN first_costs USING (uwi, date_key)
    LEFT JOIN build_well_dim USING (uwi)
    GROUP BY ALL
)
SELECT
    totals.*, coalesce(e.co2_tonnes, 0) AS co2_tonnes,
    opex_total_cad / nullif(production_boe, 0) AS opex_par_boe,
    coalesce(e.co2_tonnes, 0) / nullif(production_boe, 0) AS intensite_carbone
FROM totals
LEFT JOIN build_emissions_fact AS e USING (date_key, region)
