SELECT
    uwi, latitude, longitude, status, operator_name, area, region, field,
    year(spud_date)::INTEGER AS spud_year, month(spud_date)::INTEGER AS spud_month,
    sum(volume_boe) AS production_boe, sum(volume_brut) AS volume_brut, sum(revenu_estime_cad) AS revenue_cad,
    max(production_cumulative_boe) AS cumulative_boe, avg(wcs_cad) AS mean_wcs_cad
FROM report_lines
WHERE latitude IS NOT NULL
GROUP BY ALL
