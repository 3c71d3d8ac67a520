SELECT
    *, opex_cad / volume_boe AS opex_par_boe,
    if(product_type = 'GAS', opex_par_boe NOT BETWEEN 4 AND 10, opex_par_boe NOT BETWEEN 15 AND 30) AS failed
FROM (
    SELECT product_type, sum(volume_boe) AS volume_boe, sum(opex_cad) AS opex_cad
    FROM build_production_fact
    GROUP BY ALL
)
WHERE volume_boe > 0
