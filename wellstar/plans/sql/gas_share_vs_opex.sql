SELECT
    region, sum(volume_boe) AS production_boe,
    sum(if(is_gas, volume_boe, 0)) / nullif(production_boe, 0) AS gas_share,
    sum(if(has_gas AND has_liquid, volume_boe, 0)) / nullif(production_boe, 0) AS mixed_share,
    sum(opex_cad) / nullif(production_boe, 0) AS opex_per_boe,
    sum(opex_cad) FILTER (is_gas) / nullif(sum(volume_boe) FILTER (is_gas), 0) AS gas_opex_per_boe,
    sum(opex_cad) FILTER (NOT is_gas) / nullif(sum(volume_boe) FILTER (NOT is_gas), 0) AS liquid_opex_per_boe
FROM (
    SELECT
        *, product_type = 'GAS' AS is_gas,
        bool_or(is_gas AND volume_boe > 0) OVER (PARTITION BY uwi, date_key) AS has_gas,
        bool_or(NOT is_gas AND volume_boe > 0) OVER (PARTITION BY uwi, date_key) AS has_liquid
    FROM report_lines
)
GROUP BY region
