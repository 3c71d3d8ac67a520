SELECT
    file_month, count(*) AS line_count, count(*) FILTER (failed_step = 1) AS no_id,
    count(*) FILTER (failed_step = 2) AS bad_product, count(*) FILTER (failed_step = 3) AS bad_activity,
    count(*) FILTER (failed_step = 4) AS bad_volume, count(*) FILTER (failed_step IS NULL) AS kept,
    count(*) FILTER (failed_step IS NULL AND date IS NULL) AS undated
FROM typed_lines
GROUP BY file_month
