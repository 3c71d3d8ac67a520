SELECT uwi, date_key, product_type, opex_forage, opex_maintenance, capex, 'CAD' AS devise
FROM costed_volumes
