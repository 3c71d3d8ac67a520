SELECT 'product' AS slicer, product_type AS slicer_value FROM marketed_lines
UNION SELECT 'region', region FROM build_region_dim
UNION SELECT 'operator', operator_name FROM build_well_dim
UNION SELECT 'status', status FROM build_well_dim
UNION SELECT 'well', uwi FROM build_well_dim
UNION SELECT 'year', strftime(date, '%Y') FROM build_date_dim
UNION SELECT 'month', strftime(date, '%Y-%m') FROM build_date_dim
