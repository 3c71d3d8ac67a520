SELECT operator_id, uwi, date, date_key, product_type, activity_type, volume_brut, volume_boe
FROM typed_lines
WHERE failed_step IS NULL
