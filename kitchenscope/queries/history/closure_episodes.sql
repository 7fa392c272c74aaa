-- Unbroken runs of closures, with the inspection after each.
-- uses: scored_history
WITH closures AS (
    SELECT *, inspection_number - row_number() OVER (PARTITION BY camis ORDER BY inspection_number) AS run
    FROM scored_history
    WHERE action ILIKE '%closed%'
), runs AS (
    SELECT
        camis,
        min(inspection_date) AS closed_at,
        count(*) AS closed_inspections,
        first(hygiene_index ORDER BY inspection_number) AS index_at_closure,
        max(inspection_number) AS last_number
    FROM closures
    GROUP BY camis, run
)
SELECT
    runs.* EXCLUDE (last_number),
    reopening.inspection_date AS reopened_at,
    reopening.hygiene_index AS index_at_reopening,
    date_sub('day', closed_at, reopened_at) AS days_closed
FROM runs LEFT JOIN scored_history AS reopening
    ON reopening.camis = runs.camis AND reopening.inspection_number = last_number + 1
