-- Old and new values of each restated inspection.
-- uses: rolled_up_inspections, restated_inspections
SELECT
    camis,
    inspection_date,
    CASE
        WHEN was.violation_count IS NULL THEN 'new'
        WHEN was.violation_count = now.violation_count
            AND was.critical_violations = now.critical_violations
            AND was.score IS NOT DISTINCT FROM now.score
            AND was.grade IS NOT DISTINCT FROM now.grade THEN 'same'
        ELSE 'changed'
    END AS change,
    was.violation_count AS old_violation_count,
    now.violation_count AS new_violation_count,
    was.critical_violations AS old_critical_violations,
    now.critical_violations AS new_critical_violations,
    was.score AS old_score,
    now.score AS new_score,
    was.grade AS old_grade,
    now.grade AS new_grade
FROM restated_inspections AS now LEFT JOIN rolled_up_inspections AS was USING (camis, inspection_date)
