-- Each well's last valid register line, described.
SELECT
    uwi, operator_name, area, region, field,
    nullif(type_short_desc, 'N/A') AS well_type,
    CASE
        WHEN mode_short_desc IN ('FLOW', 'PUMP', 'GASLFT') THEN 'ACTIVE'
        WHEN mode_short_desc = 'SUSP' THEN 'SUSPENDED'
        WHEN mode_short_desc IN ('ABD', 'ABZONE', 'ABRENT', 'ABDWHP', 'J&A') THEN 'ABANDONED'
        ELSE nullif(mode_short_desc, 'N/A')
    END AS status,
    CASE WHEN regexp_full_match(fin_drl_date, '\d{8}') AND fin_drl_date >= '19000101'
        THEN try_strptime(fin_drl_date, '%Y%m%d')::DATE END AS spud_date,
    latitude, longitude, line_no
FROM locate_wells
JOIN resolve_well_names USING (line_no)
JOIN read_well_register USING (line_no)
WHERE length(uwi) = 16 AND latitude BETWEEN 48.9 AND 60.1 AND longitude BETWEEN -120.2 AND -109.8
QUALIFY line_no = max(line_no) OVER (PARTITION BY uwi)
