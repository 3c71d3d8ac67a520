SELECT
    *,
    production_boe / producing_wells AS production_per_well,
    revenue_cad / nullif(production_boe, 0) AS revenue_per_boe,
    opex_cad / nullif(production_boe, 0) AS opex_per_boe,
    co2_tonnes / nullif(production_boe, 0) AS carbon_intensity,
    (revenue_cad - opex_cad) / nullif(revenue_cad, 0) AS operating_margin
FROM (
    SELECT
        CASE grouping(operator_name, annee, mois)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'operator' ELSE 'total' END AS grain,
        operator_name, annee, mois, sum(volume_boe) AS production_boe, sum(revenu_estime_cad) AS revenue_cad,
        sum(opex_cad) AS opex_cad, sum(co2_tonnes) AS co2_tonnes, sum(co2eq_tonnes) AS co2eq_tonnes,
        count(DISTINCT uwi) AS producing_wells
    FROM report_lines
    GROUP BY ROLLUP (operator_name, annee, mois)
    HAVING count(*) > 0
)
