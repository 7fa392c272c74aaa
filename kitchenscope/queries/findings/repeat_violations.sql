-- How often a code is cited again at the very next inspection.
-- uses: clean_inspections, establishment_history
WITH citations AS (
    SELECT DISTINCT camis, inspection_number, violation_code
    FROM clean_inspections JOIN establishment_history USING (camis, inspection_date)
    WHERE violation_code IS NOT NULL
)
SELECT
    own.violation_code,
    count(*) AS cited,
    count(later.camis) AS followed,
    count(again.camis) AS repeated,
    repeated / nullif(followed, 0) AS repeat_share
FROM citations AS own
LEFT JOIN establishment_history AS later
    ON later.camis = own.camis AND later.inspection_number = own.inspection_number + 1
LEFT JOIN citations AS again
    ON again.camis = own.camis
    AND again.inspection_number = own.inspection_number + 1
    AND again.violation_code = own.violation_code
GROUP BY own.violation_code
