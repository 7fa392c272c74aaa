-- The ten ZIPs with the highest mean index in each year.
-- uses: scored_history
SELECT
    year,
    row_number() OVER (PARTITION BY year ORDER BY round(mean_hygiene_index, 6) DESC, zipcode) AS position,
    * EXCLUDE (year)
FROM (
    SELECT
        year(inspection_date)::INTEGER AS year,
        zipcode,
        count(*) AS inspections,
        avg(hygiene_index) AS mean_hygiene_index,
        avg((critical_violations > 0)::INTEGER) AS critical_share
    FROM scored_history
    WHERE zipcode IS NOT NULL AND hygiene_index IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
