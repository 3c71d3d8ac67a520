WITH pieces AS (
    SELECT line_no, unnest(regexp_extract(
        uwi_display, '^(\d\d)/(\d\d)-(\d\d)-(\d{3})-(\d\d)([WE]\d)/(\d+)$',
        ['ee', 'll', 'ss', 'ttt', 'rr', 'mm', 'v']))
    FROM read_well_register
), steps AS (
    SELECT
        *,
        try_cast(ttt AS INTEGER) AS township,
        floor((try_cast(ss AS INTEGER) - 1) / 6) AS s_row,
        floor((try_cast(ll AS INTEGER) - 1) / 4) AS l_row,
        try_cast(ss AS INTEGER) - 1 - 6 * s_row AS s_step,
        try_cast(ll AS INTEGER) - 1 - 4 * l_row AS l_step
    FROM pieces
    WHERE ee <> ''
)
SELECT
    line_no,
    '1' || ee || ll || ss || ttt || rr || mm || if(length(v) = 1, '0', '') || v AS uwi,
    49 + (township - 1 + (s_row + (l_row + 0.5) / 4) / 6) * 6 / 69.0857 AS latitude,
    base - (try_cast(rr AS INTEGER) - 1
        + (if(s_row % 2 = 0, 5 - s_step, s_step) + (if(l_row % 2 = 0, 3 - l_step, l_step) + 0.5) / 4) / 6
    ) * 6 / (69.172 * cos(radians(latitude))) AS longitude,
    CASE
        WHEN mm = 'W6' OR (mm = 'W5' AND township >= 78) THEN 'Peace River'
        WHEN township >= 56 THEN 'Nord'
        WHEN township >= 31 THEN 'Central'
        ELSE 'Sud'
    END AS region,
    coalesce(area_name, 'Inconnu') AS area
FROM steps
LEFT JOIN (VALUES
    ('W2', -102, 'Est (W2)'), ('W3', -106, 'Est (W3)'), ('W4', -110, 'Plaines (W4)'),
    ('W5', -114, 'Contreforts (W5)'), ('W6', -118, 'Nord-Ouest (W6)')
) AS meridians(mm, base, area_name) USING (mm)
