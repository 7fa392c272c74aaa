-- One row per establishment and date, with counts and first non-null values.
-- uses: clean_inspections
SELECT
    camis,
    inspection_date,
    count(violation_code) AS violation_count,
    count(*) FILTER (is_critical_description) AS critical_violations,
    any_value(score ORDER BY row_seq) AS score,
    any_value(grade ORDER BY row_seq) AS grade,
    any_value(action ORDER BY row_seq) AS action,
    any_value(zipcode ORDER BY row_seq) AS zipcode
FROM clean_inspections
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
GROUP BY camis, inspection_date
