-- Each establishment's latest inspection and the letter grade in force.
-- uses: rolled_up_inspections
WITH latest AS (
    SELECT * FROM rolled_up_inspections
    QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY camis)
), graded AS (
    SELECT camis, grade AS letter_grade, inspection_date AS graded_at
    FROM rolled_up_inspections
    WHERE grade IN ('A', 'B', 'C')
    QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY camis)
)
SELECT
    camis,
    inspection_date AS last_inspection_date,
    score,
    critical_violations,
    zipcode,
    coalesce(action ILIKE '%closed%', false) AS is_closed,
    letter_grade,
    graded_at
FROM latest LEFT JOIN graded USING (camis)
