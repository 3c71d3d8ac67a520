SELECT
    operator_id, date_key, sum(if(delay > 0, 0, volume_boe)) AS first_boe,
    sum(if(delay > 0, volume_boe, 0)) AS late_boe, count(*) FILTER (delay > 0) AS late_lines,
    max(if(delay > 0, delay, 0))::INTEGER AS max_delay, late_boe / nullif(sum(volume_boe), 0) AS late_share
FROM (
    SELECT *, CASE WHEN regexp_full_match(file_month, '\d{4}-\d\d')
        THEN date_diff('month', date, try_cast(file_month || '-01' AS DATE)) END AS delay
    FROM marketed_lines
)
GROUP BY operator_id, date_key
