-- Each ZIP's mean index and rank under four sets of weights.
-- uses: scored_history
WITH scaled AS (
    SELECT
        zipcode,
        (score_filled - min(score_filled) OVER ())
            / (max(score_filled) OVER () - min(score_filled) OVER () + 1e-9) AS s,
        (critical_violations - min(critical_violations) OVER ())
            / (max(critical_violations) OVER () - min(critical_violations) OVER () + 1e-9) AS c,
        (violation_count - min(violation_count) OVER ())
            / (max(violation_count) OVER () - min(violation_count) OVER () + 1e-9) AS v
    FROM scored_history
), weighted AS (
    SELECT
        zipcode,
        unnest(['default', 'equal', 'score_only', 'critical_only']) AS scenario,
        unnest([4e-1 * s + 5e-1 * c + 1e-1 * v, s + c + v, s, 0 * s + c]) AS raw
    FROM scaled
), indexed AS (
    SELECT *, 100 * (raw - min(raw) OVER own) / (max(raw) OVER own - min(raw) OVER own + 1e-9) AS hygiene_index
    FROM weighted
    WINDOW own AS (PARTITION BY scenario)
)
SELECT
    scenario,
    zipcode,
    count(*) AS inspections,
    avg(hygiene_index) AS mean_hygiene_index,
    CASE WHEN mean_hygiene_index IS NOT NULL
        THEN rank() OVER (PARTITION BY scenario ORDER BY round(mean_hygiene_index, 6) DESC)
    END AS zip_rank
FROM indexed
WHERE zipcode IS NOT NULL
GROUP BY scenario, zipcode
