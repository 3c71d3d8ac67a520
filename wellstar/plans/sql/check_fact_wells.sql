SELECT m.uwi, w.uwi AS matched_uwi, region, count(*) AS line_count, sum(volume_boe) AS production_boe
FROM marketed_lines AS m
JOIN build_well_dim AS w ON well_key = upper(trim(w.uwi, ' '))
WHERE m.uwi NOT IN (SELECT uwi FROM build_well_dim)
GROUP BY ALL
