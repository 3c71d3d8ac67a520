SELECT *, 100 - 100 * lines_left / (SELECT nullif(count(*), 0) FROM filings) AS pct_removed
FROM (
    SELECT
        step_no, rule,
        (SELECT count(*) FROM typed_lines WHERE coalesce(failed_step, 5) > step_no) AS lines_left,
        (SELECT count(*) FROM typed_lines WHERE failed_step = step_no) AS lines_lost
    FROM (VALUES (0, 'read'), (1, 'uwi'), (2, 'product'), (3, 'activity'), (4, 'volume'))
        AS steps(step_no, rule)
)
