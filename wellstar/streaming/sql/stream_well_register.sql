SELECT * FROM last_well_lines
