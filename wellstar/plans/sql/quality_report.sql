SELECT
    *,
    CASE WHEN failures = 0 THEN 'pass' WHEN check_name LIKE 'relationships:%' THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT concat_ws(':', rule, table_name, column_name) AS check_name, failures FROM check_structure
    UNION ALL SELECT 'check_boe_factor', count(*) FROM check_boe_factor WHERE failed
    UNION ALL SELECT 'check_opex_band', count(*) FROM check_opex_band WHERE failed
    UNION ALL SELECT 'check_revenue_coverage', count(*) FROM check_revenue_coverage WHERE failed
    UNION ALL SELECT 'check_carbon_intensity', count(*) FROM check_carbon_intensity WHERE failed
    UNION ALL SELECT 'check_emission_scope', count(*) FROM check_emission_scope WHERE failed
    UNION ALL SELECT 'check_co2e_ratio', count(*) FROM check_co2e_ratio WHERE failed
    UNION ALL SELECT 'check_gas_price', count(*) FROM check_gas_price WHERE failed
    UNION ALL SELECT 'check_shared_universe', count(*) FROM check_shared_universe
)
