-- The stripped cells of each usable register line, as a list of 24.
SELECT
    line_no,
    list_resize(
        [regexp_replace(cell, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') FOR cell IN split(raw_line, chr(9))],
        24, ''
    ) AS cells
FROM well_register
WHERE trim(raw_line, ' ') <> '' AND len(split(raw_line, chr(9))) <= 24
