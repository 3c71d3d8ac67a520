SELECT
    uwi, region, sum(revenu_estime_cad) AS revenue_cad,
    dense_rank() OVER (ORDER BY round(revenue_cad, 2) DESC NULLS LAST) AS revenue_rank,
    dense_rank() OVER (PARTITION BY region ORDER BY round(revenue_cad, 2) DESC NULLS LAST) AS region_rank
FROM report_lines
GROUP BY uwi, region
