-- The letter grades held at the end of each quarter, per ZIP.
-- uses: rolled_up_inspections
WITH graded AS (
    SELECT *, date_trunc('quarter', inspection_date)::TIMESTAMP AS quarter
    FROM rolled_up_inspections
    WHERE grade IN ('A', 'B', 'C')
), held AS (
    SELECT period, zipcode, grade
    FROM graded JOIN (SELECT DISTINCT quarter AS period FROM graded) ON quarter <= period
    QUALIFY inspection_date = max(inspection_date) OVER (PARTITION BY camis, period)
)
SELECT
    zipcode,
    period,
    count(*) FILTER (grade = 'A') AS grade_a,
    count(*) FILTER (grade = 'B') AS grade_b,
    count(*) FILTER (grade = 'C') AS grade_c
FROM held
WHERE zipcode IS NOT NULL
GROUP BY zipcode, period
