SELECT uwi, date_key, product_type, volume_boe, opex_total, opex_per_boe
FROM costed_volumes
WHERE round(opex_per_boe, 6) NOT BETWEEN 2 AND 60
