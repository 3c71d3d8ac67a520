SELECT
    region, opex_cad, (row_number() OVER steps)::INTEGER AS step_no,
    if(region = 'ALL', 0, sum(opex_cad) OVER steps - opex_cad) AS step_start,
    if(region = 'ALL', opex_cad, sum(opex_cad) OVER steps) AS step_end
FROM region_year_sums
WHERE annee IS NULL
WINDOW steps AS (ORDER BY region = 'ALL', round(opex_cad, 2) DESC, region)
