SELECT *, volume_boe > 0 AND revenu_estime_cad <= 0 AS failed
FROM (
    SELECT product_type, sum(volume_boe) AS volume_boe, sum(coalesce(revenu_estime_cad, 0)) AS revenu_estime_cad
    FROM build_production_fact
    GROUP BY ALL
)
