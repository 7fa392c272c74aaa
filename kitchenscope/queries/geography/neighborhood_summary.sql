-- The seven measures per neighbourhood and quarter.
-- uses: scored_history, clean_with_boundaries
SELECT
    neighborhood,
    date_trunc('quarter', inspection_date)::TIMESTAMP AS period,
    avg(hygiene_index) AS mean_hygiene_index,
    median(hygiene_index) AS median_hygiene_index,
    count(*) AS inspections,
    count(DISTINCT camis) AS unique_establishments,
    avg(score) AS mean_score,
    avg(critical_violations) AS mean_critical_violations,
    avg(coalesce(action ILIKE '%closed%', false)::INTEGER) AS closure_share
FROM scored_history JOIN (
    SELECT camis, inspection_date, any_value(neighborhood ORDER BY row_seq, boundary_id) AS neighborhood
    FROM clean_with_boundaries
    GROUP BY camis, inspection_date
) USING (camis, inspection_date)
WHERE neighborhood IS NOT NULL
GROUP BY ALL
