WITH choices AS (
    SELECT 'none' AS slicer, NULL AS slicer_value
    UNION ALL
    SELECT * FROM slicer_values WHERE slicer IN ('operator', 'status', 'year')
), produced AS (
    SELECT slicer, slicer_value, count(DISTINCT uwi) AS wells, sum(volume_boe) AS boe
    FROM (
        SELECT
            *,
            unnest(['none', 'operator', 'status', 'year']) AS slicer,
            unnest([NULL, operator_name, status, annee::VARCHAR]) AS slicer_value
        FROM report_lines
    )
    GROUP BY ALL
)
SELECT
    c.slicer, c.slicer_value, coalesce(wells, 0) AS producing_wells, boe / wells AS production_per_well,
    (SELECT count(*) FROM build_well_dim WHERE status = 'ACTIVE'
        AND (c.slicer <> 'operator' OR operator_name IS NOT DISTINCT FROM c.slicer_value)) AS active_wells,
    (SELECT count(*) FROM build_well_dim WHERE status = 'ABANDONED'
        AND (c.slicer <> 'operator' OR operator_name IS NOT DISTINCT FROM c.slicer_value)) AS abandoned_wells
FROM choices AS c
LEFT JOIN produced AS p ON p.slicer = c.slicer AND p.slicer_value IS NOT DISTINCT FROM c.slicer_value
