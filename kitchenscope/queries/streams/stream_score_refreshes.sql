-- Restated inspections scored with the median and the extremes of the feed.
-- uses: scored_history, restated_rows, restated_inspections
WITH frozen AS (
    SELECT
        median(score) AS median_score,
        min(score) AS score_low,
        max(score) - min(score) + 1e-9 AS score_span,
        min(critical_violations) AS critical_low,
        max(critical_violations) - min(critical_violations) + 1e-9 AS critical_span,
        min(violation_count) AS count_low,
        max(violation_count) - min(violation_count) + 1e-9 AS count_span,
        min(hygiene_index_raw) AS raw_low,
        max(hygiene_index_raw) - min(hygiene_index_raw) + 1e-9 AS raw_span
    FROM scored_history
)
SELECT
    camis,
    inspection_date,
    pulled_at,
    violation_count,
    critical_violations,
    score,
    100 * (
        4e-1 * (coalesce(score, scale.median_score) - scale.score_low) / scale.score_span
        + 5e-1 * (critical_violations - scale.critical_low) / scale.critical_span
        + 1e-1 * (violation_count - scale.count_low) / scale.count_span
        - scale.raw_low
    ) / scale.raw_span AS hygiene_index
FROM (SELECT *, (SELECT frozen FROM frozen) AS scale FROM restated_inspections)
JOIN (SELECT DISTINCT camis, inspection_date, pulled_at FROM restated_rows) USING (camis, inspection_date)
