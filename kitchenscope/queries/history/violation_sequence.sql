-- Violation rows in sequence within their establishment.
-- uses: clean_inspections
SELECT
    row_seq,
    camis,
    inspection_date,
    CASE WHEN camis IS NOT NULL THEN row_number() OVER in_time END AS inspection_number,
    CASE WHEN camis IS NOT NULL THEN lag(inspection_date) OVER in_time END AS prev_inspection_date,
    date_sub('day', prev_inspection_date, inspection_date) AS days_since_prev
FROM clean_inspections
WINDOW in_time AS (PARTITION BY camis ORDER BY inspection_date NULLS LAST, row_seq)
