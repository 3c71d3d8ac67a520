WITH nulls AS (
    SELECT 'stg_production' AS table_name, count(*) - count(COLUMNS(['uwi', 'date_key', 'volume_boe']))
    FROM ingest_filings
    UNION ALL BY NAME
    SELECT 'stg_wells' AS table_name, count(*) - count(COLUMNS(['uwi', 'latitude', 'longitude']))
    FROM ingest_well_register
    UNION ALL BY NAME
    SELECT 'stg_prices' AS table_name, count(*) - count(COLUMNS(['date_key', 'wcs_cad'])) FROM ingest_prices
    UNION ALL BY NAME
    SELECT 'stg_costs' AS table_name, count(*) - count(COLUMNS(['uwi', 'date_key'])) FROM build_costs
    UNION ALL BY NAME
    SELECT 'stg_emissions' AS table_name, count(*) - count(COLUMNS(['uwi', 'date_key'])) FROM build_emissions
    UNION ALL BY NAME
    SELECT 'fact_production_enriched' AS table_name, count(*) - count(COLUMNS(['uwi', 'date_key']))
    FROM build_production_fact
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS(['date_key', 'date'])) FROM build_date_dim
    UNION ALL BY NAME
    SELECT 'dim_puits' AS table_name, count(*) - count(uwi) AS uwi FROM build_well_dim
    UNION ALL BY NAME
    SELECT 'fact_kpis_mensuels' AS table_name, count(*) - count(date_key) AS date_key FROM build_monthly_kpis
    UNION ALL BY NAME
    SELECT 'fact_emissions_scope' AS table_name, count(*) - count(date_key) AS date_key
    FROM build_emissions_fact
)
SELECT 'not_null' AS rule, *
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE failures)
UNION ALL
SELECT 'unique', 'stg_wells', 'uwi', count(*)
FROM (SELECT uwi FROM ingest_well_register GROUP BY ALL HAVING count(uwi) > 1)
UNION ALL
SELECT 'unique', 'stg_prices', 'date_key', count(*)
FROM (SELECT date_key FROM ingest_prices GROUP BY ALL HAVING count(date_key) > 1)
UNION ALL
SELECT 'unique', 'dim_date', 'date_key', count(*)
FROM (SELECT date_key FROM build_date_dim GROUP BY ALL HAVING count(date_key) > 1)
UNION ALL
SELECT 'unique', 'dim_puits', 'uwi', count(*)
FROM (SELECT uwi FROM build_well_dim GROUP BY ALL HAVING count(uwi) > 1)
UNION ALL
SELECT 'accepted_values', 'stg_production', 'product_type', count(DISTINCT product_type)
FROM ingest_filings WHERE product_type NOT IN ('OIL', 'GAS', 'WATER', 'COND')
UNION ALL
SELECT 'accepted_values', 'stg_production', 'activity_type', count(DISTINCT activity_type)
FROM ingest_filings WHERE activity_type NOT IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE')
UNION ALL
SELECT 'accepted_values', 'stg_emissions', 'scope', count(DISTINCT scope)
FROM build_emissions WHERE scope <> 'Scope1'
UNION ALL
SELECT 'accepted_values', 'fact_emissions_scope', 'scope', count(DISTINCT scope)
FROM build_emissions_fact WHERE scope <> 'Scope1'
UNION ALL
SELECT 'relationships', 'fact_production_enriched', 'uwi', count(*)
FROM build_production_fact ANTI JOIN build_well_dim USING (uwi)
