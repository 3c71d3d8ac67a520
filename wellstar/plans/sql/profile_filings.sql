SELECT
    (SELECT count(*) FROM filings) AS raw_lines,
    (SELECT count(*) FROM typed_lines WHERE volume_brut < 0) AS negative_lines,
    count(*) AS clean_lines, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS months, count(DISTINCT uwi) AS ids, count(DISTINCT operator_id) AS operators,
    count(*) - count(date) AS null_dates, count(*) - count(operator_id) AS null_operators
FROM ingest_filings
