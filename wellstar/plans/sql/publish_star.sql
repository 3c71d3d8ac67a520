SELECT 'stg_production' AS object_name, 'view' AS kind, count(*) AS row_count, sum(volume_boe) AS control_total
FROM ingest_filings
UNION ALL SELECT 'stg_wells', 'view', count(*), NULL FROM ingest_well_register
UNION ALL SELECT 'stg_prices', 'view', count(*), NULL FROM ingest_prices
UNION ALL SELECT 'stg_costs', 'view', count(*), sum(opex_total) FROM costed_volumes
UNION ALL SELECT 'stg_emissions', 'view', count(*), sum(co2eq_total) FROM build_emissions
UNION ALL SELECT 'dim_date', 'table', count(*), NULL FROM build_date_dim
UNION ALL SELECT 'dim_puits', 'table', count(*), NULL FROM build_well_dim
UNION ALL SELECT 'dim_region', 'table', count(*), NULL FROM build_region_dim
UNION ALL SELECT 'fact_production_enriched', 'table', count(*), sum(volume_boe) FROM build_production_fact
UNION ALL SELECT 'fact_kpis_mensuels', 'table', count(*), sum(production_boe) FROM build_monthly_kpis
UNION ALL SELECT 'fact_emissions_scope', 'table', count(*), sum(co2eq_total) FROM build_emissions_fact
