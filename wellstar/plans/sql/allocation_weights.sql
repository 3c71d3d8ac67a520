SELECT *, volume_boe / sum(volume_boe) OVER (PARTITION BY operator_id, date_key) AS weight
FROM (
    SELECT operator_id, date_key, uwi, sum(volume_boe) AS volume_boe
    FROM marketed_lines
    WHERE operator_id IS NOT NULL
    GROUP BY ALL
)
WHERE volume_boe > 0
