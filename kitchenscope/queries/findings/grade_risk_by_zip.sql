-- What A grades hide in each ZIP, and how grades correlate with the index.
-- uses: scored_history
SELECT
    zipcode,
    count(*) AS graded_inspections,
    count(*) FILTER (grade = 'A') AS a_inspections,
    avg((critical_violations > 0)::INTEGER) FILTER (grade = 'A') AS a_critical_share,
    avg(hygiene_index) FILTER (grade = 'A') AS a_mean_hygiene_index,
    CASE WHEN count(DISTINCT grade) > 1 AND count(DISTINCT hygiene_index) > 1
        THEN corr(ascii(grade), hygiene_index)
    END AS grade_index_correlation
FROM scored_history
WHERE zipcode IS NOT NULL AND grade IN ('A', 'B', 'C')
GROUP BY zipcode
