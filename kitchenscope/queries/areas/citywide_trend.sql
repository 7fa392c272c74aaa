-- Monthly measures per borough and for the whole city.
-- uses: described_history
SELECT
    CASE grouping(boro) WHEN 0 THEN 'boro' ELSE 'city' END AS level,
    boro,
    date_trunc('month', inspection_date)::TIMESTAMP AS period,
    avg(hygiene_index) AS mean_hygiene_index,
    median(hygiene_index) AS median_hygiene_index,
    count(*) AS inspections,
    count(DISTINCT camis) AS unique_establishments,
    avg(score) AS mean_score,
    avg(critical_violations) AS mean_critical_violations,
    avg(coalesce(action ILIKE '%closed%', false)::INTEGER) AS closure_share,
    avg((critical_violations > 0)::INTEGER) AS critical_share
FROM described_history
GROUP BY GROUPING SETS ((boro, period), (period))
