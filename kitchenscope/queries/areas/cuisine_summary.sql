-- The seven measures per cuisine and year.
-- uses: described_history
SELECT
    cuisine_description,
    date_trunc('year', inspection_date)::TIMESTAMP AS period,
    avg(hygiene_index) AS mean_hygiene_index,
    median(hygiene_index) AS median_hygiene_index,
    count(*) AS inspections,
    count(DISTINCT camis) AS unique_establishments,
    avg(score) AS mean_score,
    avg(critical_violations) AS mean_critical_violations,
    avg(coalesce(action ILIKE '%closed%', false)::INTEGER) AS closure_share
FROM described_history
WHERE cuisine_description IS NOT NULL
GROUP BY ALL
