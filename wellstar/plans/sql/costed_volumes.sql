-- The cost rows, with their volume and unit cost.
WITH rates AS (
    SELECT uwi, product_type,
        max(forage) FILTER (NOT isnan(forage)) AS forage,
        max(maintenance) FILTER (NOT isnan(maintenance)) AS maintenance
    FROM well_rates
    GROUP BY ALL
), capital AS (
    SELECT uwi, date_key, first(amount ORDER BY product_type, amount DESC) AS amount
    FROM capex_base
    JOIN monthly_volumes USING (uwi, date_key, product_type)
    WHERE NOT isnan(amount)
    GROUP BY ALL
)
SELECT
    uwi, date_key, product_type, volume_boe,
    volume_boe * if(date_key % 100 <= 3, 1.15, 1) * if(stopped, 2, 1) AS charged_boe,
    greatest(0, coalesce(forage, if(product_type = 'GAS', 4.5, 15))) * charged_boe AS opex_forage,
    greatest(0, coalesce(maintenance, if(product_type = 'GAS', 1.5, 5))) * charged_boe AS opex_maintenance,
    amount * if((make_date(date_key // 100, date_key % 100, 1) - spud_date) / 365.25 < 3, 2.5, 1) AS capex,
    opex_forage + opex_maintenance AS opex_total,
    opex_total / volume_boe AS opex_per_boe
FROM monthly_volumes
LEFT JOIN rates USING (uwi, product_type)
LEFT JOIN (SELECT DISTINCT *, true AS stopped FROM incidents) USING (uwi, date_key, product_type)
LEFT JOIN capital USING (uwi, date_key)
LEFT JOIN ingest_well_register USING (uwi)
