-- The cleaned rows of each inspection's latest pull.
-- uses: clean_inspections with delivered_rows as inspection_rows
SELECT *
FROM clean_inspections
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY camis, inspection_date)
