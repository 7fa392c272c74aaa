-- Moves from one letter grade to an establishment's next.
-- uses: rolled_up_inspections
SELECT
    from_grade,
    to_grade,
    count(*) AS transitions,
    count(DISTINCT camis) AS establishments,
    count(*) / sum(count(*)) OVER (PARTITION BY from_grade) AS share,
    avg(days) AS mean_days
FROM (
    SELECT
        camis,
        grade AS from_grade,
        lead(grade) OVER in_time AS to_grade,
        date_sub('day', inspection_date, lead(inspection_date) OVER in_time) AS days
    FROM rolled_up_inspections
    WHERE grade IN ('A', 'B', 'C')
    WINDOW in_time AS (PARTITION BY camis ORDER BY inspection_date)
)
WHERE to_grade IS NOT NULL
GROUP BY from_grade, to_grade
