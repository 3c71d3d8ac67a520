SELECT
    product_type, min(volume_boe / volume_brut) AS ratio_min, max(volume_boe / volume_brut) AS ratio_max,
    if(product_type = 'GAS', 5.885, 6.29)::DOUBLE AS expected,
    abs(ratio_min - expected) > 0.01 OR abs(ratio_max - expected) > 0.01 AS failed
FROM marketed_lines
WHERE volume_brut > 0
GROUP BY product_type
