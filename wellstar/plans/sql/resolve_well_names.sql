WITH entries AS (
    SELECT
        kind, line_no,
        regexp_replace(code, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS stripped,
        regexp_replace(name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS name
    FROM (
        SELECT 'operator' AS kind, line_no, ba_code AS code, ba_name AS name FROM operator_codes
        UNION ALL
        SELECT 'field', line_no, field_code, field_name FROM field_codes
    )
    WHERE code IS NOT NULL
), latest AS (
    SELECT kind, if(kind = 'field', repeat('0', 4 - length(stripped)), '') || stripped AS code, name
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY line_no DESC) = 1
)
SELECT r.line_no, coalesce(o.name, l.name) AS operator_name, f.name AS field
FROM read_well_register AS r
LEFT JOIN latest AS o
    ON o.kind = 'operator' AND o.code = left(r.operator_code, 4) AND length(o.code) = 4
LEFT JOIN latest AS l ON l.kind = 'operator' AND l.code = left(r.licensee_code, 4)
LEFT JOIN latest AS f
    ON f.kind = 'field' AND f.code = repeat('0', 4 - length(r.field_code)) || r.field_code
