SELECT file_month, date_key, count(*) AS line_count, sum(volume_boe) AS volume_boe
FROM typed_lines
WHERE failed_step IS NULL AND file_month BETWEEN '2024-07' AND '2026-06'
    AND regexp_full_match(file_month, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
