-- The history with its hygiene index.
-- uses: establishment_history
WITH filled AS (
    SELECT *, coalesce(score, median(score) OVER ()) AS score_filled FROM establishment_history
), weighted AS (
    SELECT
        *,
        4e-1 * ((score_filled - min(score_filled) OVER ())
            / (max(score_filled) OVER () - min(score_filled) OVER () + 1e-9))
        + 5e-1 * ((critical_violations - min(critical_violations) OVER ())
            / (max(critical_violations) OVER () - min(critical_violations) OVER () + 1e-9))
        + 1e-1 * ((violation_count - min(violation_count) OVER ())
            / (max(violation_count) OVER () - min(violation_count) OVER () + 1e-9)) AS hygiene_index_raw
    FROM filled
)
SELECT
    *,
    100 * ((hygiene_index_raw - min(hygiene_index_raw) OVER ())
        / (max(hygiene_index_raw) OVER () - min(hygiene_index_raw) OVER () + 1e-9)) AS hygiene_index
FROM weighted
