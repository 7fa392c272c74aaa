-- The monthly series of the smallest ZIP.
-- uses: zip_period_summary
SELECT zipcode, period, row_number() OVER (ORDER BY period) AS position, mean_hygiene_index
FROM zip_period_summary
WHERE zipcode = (SELECT min(zipcode) FROM zip_period_summary)
