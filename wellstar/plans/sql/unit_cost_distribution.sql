SELECT
    coalesce(product_type, 'ALL') AS product_type, count(*) AS row_count,
    quantile_cont(opex_per_boe, 0.05) AS p05, quantile_cont(opex_per_boe, 0.5) AS p50,
    quantile_cont(opex_per_boe, 0.95) AS p95, sum(opex_total) / sum(volume_boe) AS weighted_opex_per_boe
FROM costed_volumes AS c
GROUP BY ROLLUP (c.product_type)
