-- The seven measures per ZIP and month.
-- uses: scored_history
SELECT
    zipcode,
    date_trunc('month', inspection_date)::TIMESTAMP AS period,
    avg(hygiene_index) AS mean_hygiene_index,
    median(hygiene_index) AS median_hygiene_index,
    count(*) AS inspections,
    count(DISTINCT camis) AS unique_establishments,
    avg(score) AS mean_score,
    avg(critical_violations) AS mean_critical_violations,
    avg(coalesce(action ILIKE '%closed%', false)::INTEGER) AS closure_share
FROM scored_history
WHERE zipcode IS NOT NULL
GROUP BY ALL
