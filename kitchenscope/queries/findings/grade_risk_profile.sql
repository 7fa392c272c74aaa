-- The seven measures, the critical share and a high percentile per grade.
-- uses: scored_history
SELECT
    grade,
    avg(hygiene_index) AS mean_hygiene_index,
    median(hygiene_index) AS median_hygiene_index,
    count(*) AS inspections,
    count(DISTINCT camis) AS unique_establishments,
    avg(score) AS mean_score,
    avg(critical_violations) AS mean_critical_violations,
    avg(coalesce(action ILIKE '%closed%', false)::INTEGER) AS closure_share,
    avg((critical_violations > 0)::INTEGER) AS critical_share,
    quantile_cont(hygiene_index, 0.9) AS p90_hygiene_index
FROM scored_history
GROUP BY grade
