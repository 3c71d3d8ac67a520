SELECT *, count(*) AS row_count
FROM (
    SELECT 'not_null' AS rule, 'filings' AS table_name, 'operator_baid' AS column_name, operator_baid AS value
        FROM filings WHERE operator_baid IS NULL
    UNION ALL SELECT 'not_null', 'filings', 'from_to_id', NULL FROM filings WHERE from_to_id IS NULL
    UNION ALL SELECT 'not_null', 'filings', 'production_month', NULL FROM filings WHERE production_month IS NULL
    UNION ALL SELECT 'not_null', 'filings', 'volume', NULL FROM filings WHERE volume IS NULL
    UNION ALL SELECT 'unique', 'operator_codes', 'ba_code', ba_code
        FROM operator_codes QUALIFY count(ba_code) OVER (PARTITION BY ba_code) > 1
    UNION ALL SELECT 'unique', 'field_codes', 'field_code', field_code
        FROM field_codes QUALIFY count(field_code) OVER (PARTITION BY field_code) > 1
    UNION ALL SELECT 'accepted_values', 'filings', 'product_id', product_id
        FROM filings WHERE product_id NOT IN ('OIL', 'GAS', 'WATER', 'COND')
    UNION ALL SELECT 'accepted_values', 'filings', 'activity_id', activity_id
        FROM filings WHERE activity_id NOT IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE')
    UNION ALL SELECT 'relationships', 'filings', 'operator_baid', operator_baid
        FROM filings ANTI JOIN operator_codes ON operator_baid = ba_code WHERE operator_baid IS NOT NULL
    UNION ALL SELECT 'relationships', 'well_rates', 'uwi', uwi
        FROM well_rates ANTI JOIN filings ON uwi = from_to_id WHERE uwi IS NOT NULL
    UNION ALL SELECT 'relationships', 'incidents', 'uwi', uwi
        FROM incidents ANTI JOIN filings ON uwi = from_to_id WHERE uwi IS NOT NULL
    UNION ALL SELECT 'relationships', 'capex_base', 'uwi', uwi
        FROM capex_base ANTI JOIN filings ON uwi = from_to_id WHERE uwi IS NOT NULL
)
GROUP BY ALL
