SELECT * EXCLUDE (line_no)
FROM last_well_lines
