-- Counts, extremes and median of each component of the index.
-- uses: scored_history
SELECT
    component,
    count(value) AS present,
    count(*) - count(value) AS missing,
    min(value) AS min_value,
    median(value) AS median_value,
    max(value) AS max_value
FROM (
    SELECT
        unnest(['score', 'critical_violations', 'violation_count', 'hygiene_index_raw']) AS component,
        unnest([score, critical_violations, violation_count, hygiene_index_raw]) AS value
    FROM scored_history
)
GROUP BY component
