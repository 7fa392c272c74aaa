-- Inspections in sequence within their establishment.
-- uses: rolled_up_inspections
SELECT
    *,
    row_number() OVER in_time AS inspection_number,
    lag(inspection_date) OVER in_time AS prev_inspection_date,
    date_sub('day', prev_inspection_date, inspection_date) AS days_since_prev
FROM rolled_up_inspections
WINDOW in_time AS (PARTITION BY camis ORDER BY inspection_date)
