SELECT operator_id, uwi, well_key, date_key, product_type, volume_brut, volume_boe
FROM marketed_lines
