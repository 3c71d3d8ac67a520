SELECT
    rule, table_name, column_name,
    if(rule IN ('not_null', 'relationships'), coalesce(sum(row_count), 0), count(row_count))::BIGINT AS failures
FROM (VALUES
    ('not_null', 'filings', 'operator_baid'), ('not_null', 'filings', 'from_to_id'),
    ('not_null', 'filings', 'production_month'), ('not_null', 'filings', 'volume'),
    ('unique', 'operator_codes', 'ba_code'), ('unique', 'field_codes', 'field_code'),
    ('accepted_values', 'filings', 'product_id'), ('accepted_values', 'filings', 'activity_id'),
    ('relationships', 'filings', 'operator_baid'), ('relationships', 'well_rates', 'uwi'),
    ('relationships', 'incidents', 'uwi'), ('relationships', 'capex_base', 'uwi')
) AS rules(rule, table_name, column_name)
LEFT JOIN raw_input_violations USING (rule, table_name, column_name)
GROUP BY rule, table_name, column_name
