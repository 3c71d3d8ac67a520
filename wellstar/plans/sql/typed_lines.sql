-- Every raw filing line with its month and volume parsed, and the first cleaning rule it fails.
SELECT
    *,
    (year(date) * 100 + month(date))::INTEGER AS date_key,
    volume_brut * CASE product_type WHEN 'GAS' THEN 5.885 WHEN 'WATER' THEN 0 ELSE 6.29 END AS volume_boe,
    CASE
        WHEN uwi IS NULL THEN 1
        WHEN coalesce(product_type, '') NOT IN ('OIL', 'GAS', 'WATER', 'COND') THEN 2
        WHEN coalesce(activity_type, '') NOT IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE') THEN 3
        WHEN coalesce(volume_brut, -1) < 0 THEN 4
    END AS failed_step
FROM (
    SELECT
        operator_baid AS operator_id, from_to_id AS uwi, product_id AS product_type,
        activity_id AS activity_type, facility_id, file_month,
        CASE WHEN regexp_full_match(production_month, '\d{4}-\d\d') AND production_month >= '0001'
            THEN try_cast(production_month || '-01' AS DATE) END AS date,
        CASE WHEN regexp_full_match(volume, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(volume AS DOUBLE)) THEN try_cast(volume AS DOUBLE) END AS volume_brut
    FROM filings
)
