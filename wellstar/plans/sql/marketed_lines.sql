-- The marketed lines, with the raw columns that some jobs need.
SELECT *, upper(trim(uwi, ' ')) AS well_key
FROM typed_lines
WHERE failed_step IS NULL AND activity_type = 'PROD' AND product_type <> 'WATER' AND date IS NOT NULL
