-- Days between inspections per ZIP and earlier grade.
-- uses: establishment_history
SELECT
    zipcode,
    prev_grade,
    count(*) AS intervals,
    avg(days_since_prev) AS mean_days,
    median(days_since_prev::DOUBLE) AS median_days,
    max(days_since_prev) AS max_days
FROM (
    SELECT *, lag(grade) OVER (PARTITION BY camis ORDER BY inspection_date) AS prev_grade
    FROM establishment_history
)
WHERE zipcode IS NOT NULL AND prev_inspection_date <> TIMESTAMP '1900-01-01'
GROUP BY zipcode, prev_grade
