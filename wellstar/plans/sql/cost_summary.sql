SELECT
    region, annee, revenue_cad, opex_cad, opex_cad / nullif(boe, 0) AS opex_per_boe,
    (revenue_cad - opex_cad) / nullif(revenue_cad, 0) AS operating_margin
FROM region_year_sums
