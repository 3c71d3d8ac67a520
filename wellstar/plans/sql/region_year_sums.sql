-- The fact's sums by region and year, with totals in every combination.
SELECT
    coalesce(region, 'ALL') AS region, annee, sum(volume_boe) AS boe, sum(revenu_estime_cad) AS revenue_cad,
    sum(opex_cad) AS opex_cad, sum(co2_tonnes) AS co2_tonnes, sum(co2eq_tonnes) AS co2eq_tonnes
FROM report_lines AS l
GROUP BY CUBE (l.region, annee)
