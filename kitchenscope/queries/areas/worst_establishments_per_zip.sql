-- The ten establishments per ZIP with the worst latest inspection.
-- uses: scored_history
SELECT
    zipcode,
    row_number() OVER (PARTITION BY zipcode ORDER BY round(hygiene_index, 6) DESC, camis) AS position,
    * EXCLUDE (zipcode)
FROM (
    SELECT
        zipcode,
        camis,
        inspection_date,
        grade,
        hygiene_index,
        count(*) OVER record AS inspections,
        count(*) FILTER (action ILIKE '%closed%') OVER record AS closures,
        avg(hygiene_index) OVER record AS mean_hygiene_index
    FROM scored_history
    WINDOW record AS (PARTITION BY camis)
    QUALIFY inspection_number = inspections
)
WHERE zipcode IS NOT NULL AND hygiene_index IS NOT NULL
QUALIFY position <= 10
