SELECT
    line_no, cells[1] AS uwi_display, cells[2] AS uwi_id, cells[3] AS update_flag,
    cells[4] AS well_name, cells[5] AS field_code, cells[6] AS pool_code, cells[7] AS os_area_code,
    cells[8] AS os_dep_code, cells[9] AS license_no, cells[10] AS licence_status,
    cells[11] AS license_issue_date, cells[12] AS licensee_code, cells[13] AS agent_code,
    cells[14] AS operator_code, cells[15] AS fin_drl_date, cells[16] AS well_total_depth,
    cells[17] AS well_stat_code, cells[18] AS well_stat_date, cells[19] AS fluid_short_desc,
    cells[20] AS mode_short_desc, cells[21] AS type_short_desc, cells[22] AS structure_short_desc,
    cells[23] AS scheme_type, cells[24] AS scheme_sub_type
FROM register_cells
